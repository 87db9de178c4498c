"""Jobs that ingest raw CSV files.

Each stage records a fingerprint of its inputs and is skipped if the latest published version has the same
fingerprint. An interrupted job therefore resumes at the first incomplete stage, and new files trigger a rerun.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from matinee.functions.genres import DEFAULT_VOCABULARY
from matinee.jobs.recommend import genre_lists
from matinee.operators import deliveries
from matinee.operators.content import GenreSpace
from matinee.operators.ranking import DEFAULT_LIST_SIZE
from matinee.sources.lines import fingerprint, read_lines
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Version


def load_ratings(spark: SparkSession, ratings_path: str, output: str) -> Version:
    """Load ratings files into the typed ``ratings`` table and write invalid lines to ``rejected``."""
    store = Store(spark, output)
    inputs = fingerprint(spark, ratings_path)
    if completed_version := _find_completed_version(store, inputs):
        return completed_version
    parsed = materialize(deliveries.parse_rating_lines(read_lines(spark, ratings_path)))
    with store.publish(inputs=inputs) as version:
        version.write("ratings", deliveries.get_accepted_lines(parsed))
        version.write("rejected", deliveries.get_rejected_lines(parsed))
    return version


def load_movies(spark: SparkSession, movies_path: str, output: str) -> Version:
    """Load catalog files into the typed ``catalog`` table and write invalid lines to ``rejected``."""
    store = Store(spark, output)
    inputs = fingerprint(spark, movies_path)
    if completed_version := _find_completed_version(store, inputs):
        return completed_version
    parsed = materialize(deliveries.parse_movie_lines(read_lines(spark, movies_path)))
    with store.publish(inputs=inputs) as version:
        version.write(
            "catalog",
            deliveries.merge_movie_lines(deliveries.get_accepted_lines(parsed)),
        )
        version.write("rejected", deliveries.get_rejected_lines(parsed))
    return version


def csv_to_recommendations(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output: str,
    *,
    k: int = DEFAULT_LIST_SIZE,
    vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
    seed: int = 0,
) -> Version:
    """Load movie and rating CSV files and publish genre-based recommendations as ``lists``.

    The loaded tables are stored in subdirectories of ``output``.
    """
    movies_version = load_movies(spark, movies_path, f"{output}/movies")
    ratings_version = load_ratings(spark, ratings_path, f"{output}/ratings")
    store = Store(spark, output)
    inputs = [movies_version.folder, ratings_version.folder, k, list(vocabulary), seed]
    if completed_version := _find_completed_version(store, inputs):
        return completed_version
    genres = GenreSpace(movies_version.read("catalog"), vocabulary)
    with store.publish(inputs=inputs) as version:
        version.write(
            "lists",
            genre_lists(ratings_version.read("ratings"), genres, k=k, seed=seed),
        )
    return version


def _find_completed_version(store: Store, inputs) -> Version | None:
    latest = store.latest()
    return latest if latest and latest.report.get("inputs") == inputs else None
