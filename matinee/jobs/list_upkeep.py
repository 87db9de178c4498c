"""Jobs that publish and refresh genre-based recommendations of unrated movies for every user.

Ratings, catalog, profiles and recommendation lists share one store, so they are updated atomically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.genres import DEFAULT_VOCABULARY, split_genres
from matinee.jobs.updates import apply_edits, apply_feed, start_ratings, stored_cells
from matinee.operators import catalog, matrix
from matinee.operators.content import GenreSpace
from matinee.operators.ranking import DEFAULT_LIST_SIZE, attach_titles, list_changes
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Version
from matinee.sources.tables import read_movies, read_parquet, read_ratings


def publish_lists(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    *,
    k: int = DEFAULT_LIST_SIZE,
    vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
) -> Version:
    """Publish each user's top-k unrated movies by genre as ``lists``, with the state needed to refresh them."""
    with Store(spark, output).publish(k=k, vocabulary=list(vocabulary)) as version:
        start_ratings(
            version, matrix.get_latest_ratings(read_ratings(spark, ratings_path))
        )
        version.write(
            "movies", catalog.to_stored_catalog(read_movies(spark, movies_path))
        )
        genres = _load_genre_space(version)
        version.write("profiles", genres.profiles(stored_cells(version)))
        _write_recommendations(version, genres)
    return version


def refresh_lists(
    spark: SparkSession, edits_path: str, feed_path: str, output: str
) -> Version:
    """Apply catalog edits and new ratings to the published lists, and write the diff to ``changes``.

    Profiles are recomputed only for users whose ratings changed or who rated an edited movie. All
    lists are re-ranked, since a new movie can enter any user's list. Invalid input is quarantined in
    ``rejected_edits`` and ``rejected_events``. Replaying previously merged input is a no-op.
    """
    store = Store(spark, output)
    previous = store.current()
    with store.publish_after(previous, **previous.report) as version:
        changed_ratings = apply_feed(
            version,
            read_parquet(spark, feed_path, "rating_feed"),
            quarantine="rejected_events",
        )
        edited_movies = apply_edits(
            version,
            read_parquet(spark, edits_path, "movie_edits"),
            quarantine="rejected_edits",
        )
        affected_ratings = stored_cells(version, among=edited_movies.select("movie_id"))
        genres = _load_genre_space(version)
        affected_users = materialize(
            changed_ratings.select("user_id")
            .union(affected_ratings.select("user_id"))
            .distinct()
        )
        # The left join gives users whose profile is now empty a null vector, which overwrites their old one.
        profiles = affected_users.join(
            genres.profiles(stored_cells(version, among=affected_users)),
            "user_id",
            "left",
        )
        version.upsert("profiles", profiles, ["user_id"])
        version.write(
            "changes",
            list_changes(
                previous.read("lists"), _write_recommendations(version, genres)
            ),
        )
    return version


def _load_genre_space(version: Version) -> GenreSpace:
    movies = catalog.get_active_movies(version.read("movies")).withColumn(
        "genres", split_genres("genres")
    )
    return GenreSpace(materialize(movies), version.report["vocabulary"])


def _write_recommendations(version: Version, genres: GenreSpace) -> DataFrame:
    profiles = version.read("profiles").filter("vector IS NOT NULL")
    recommendations = genres.recommend(
        profiles, version.report["k"], seen=stored_cells(version)
    )
    return version.write("lists", attach_titles(recommendations, genres.catalog))
