"""Streaming jobs that incrementally update genre profiles and content-based recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs.updates import merge_events, start_ratings, stored_cells
from matinee.operators.content import GenreSpace
from matinee.operators.matrix import get_latest_ratings, filter_valid_ratings
from matinee.operators.ranking import DEFAULT_LIST_SIZE
from matinee.sources.store import Store, Version
from matinee.streaming.sinks import write_stream_to_store, materialize_batch

_PROFILE_KEYS = ["user_id", "genre"]


def maintain_profiles(
    rating_stream: DataFrame,
    ratings: DataFrame,
    genre_space: GenreSpace,
    output_path: str,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update genre profiles (see ``read_profiles``), bootstrapping from the ``ratings`` log on the first run.

    Each micro-batch applies only its deltas, so the full history is never re-aggregated.
    """
    _initialize_profiles(ratings, genre_space, output_path)
    return write_stream_to_store(
        rating_stream,
        output_path,
        lambda batch_df, v: _update_profiles(
            materialize_batch(batch_df, v), genre_space, v
        ),
        trigger_interval,
    )


def maintain_content_lists(
    rating_stream: DataFrame,
    ratings: DataFrame,
    genre_space: GenreSpace,
    output_path: str,
    *,
    k: int = DEFAULT_LIST_SIZE,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``maintain_profiles``, but also refresh the top-k unrated movies of each user in the micro-batch."""
    _initialize_profiles(ratings, genre_space, output_path)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        events = materialize_batch(batch_df, version)
        _update_profiles(events, genre_space, version)
        users = filter_valid_ratings(events).select("user_id").distinct()
        profiles = genre_space.profiles_from_weights(read_profiles(version, users))
        ranked = genre_space.recommend(profiles, k, seen=stored_cells(version, users))
        recommendations = ranked.groupBy("user_id").agg(
            F.expr("collect_list(struct(rank, movie_id, score)) AS movies")
        )
        # The left join gives users with a now-empty profile a null list, which clears their stale recommendations.
        version.upsert(
            "lists", users.join(recommendations, "user_id", "left"), ["user_id"]
        )

    return write_stream_to_store(
        rating_stream, output_path, process_batch, trigger_interval
    )


def read_profiles(version: Version, users: DataFrame | None = None) -> DataFrame:
    """Read ``(user_id, genre, weight, n_movies)`` as of ``version``, optionally filtered to ``users``."""
    return version.read("profiles", users).filter("n_movies > 0")


def read_recommendations(version: Version) -> DataFrame:
    """Read ``(user_id, rank, movie_id, score)`` as of ``version``."""
    return version.read("lists").selectExpr("user_id", "inline(movies)")


def _initialize_profiles(
    ratings: DataFrame, genre_space: GenreSpace, output_path: str
) -> None:
    store = Store(ratings.sparkSession, output_path)
    if store.latest() is None:
        with store.publish() as version:
            start_ratings(version, get_latest_ratings(ratings))
            weights = genre_space.profile_weights(stored_cells(version))
            version.write(
                "profiles",
                weights.withColumnRenamed("n_ratings", "n_movies"),
                bucket_by="user_id",
            )


def _update_profiles(
    events: DataFrame, genre_space: GenreSpace, version: Version
) -> None:
    deltas = genre_space.by_genre(merge_events(version, events)).selectExpr(
        *_PROFILE_KEYS,
        "rating - old_rating AS weight",
        "bigint(rating > 0) - bigint(old_rating > 0) AS n_movies",
    )
    grouped = (
        read_profiles(version, events.select("user_id"))
        .unionByName(deltas)
        .groupBy(*_PROFILE_KEYS)
    )
    updated_profiles = grouped.agg(
        F.expr("sum(weight) AS weight"), F.expr("sum(n_movies) AS n_movies")
    )
    version.upsert("profiles", updated_profiles, _PROFILE_KEYS)
