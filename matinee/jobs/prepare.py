"""Jobs that prepare and inspect the rating log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import matrix, split
from matinee.sources.scratch import materialize
from matinee.sources.store import Store, Version
from matinee.sources.tables import read_ratings


def write_random_split(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 0,
) -> Version:
    """Split valid ratings into train and test sets by ``weights``, and write each as a partition of ``split``."""
    ratings = matrix.filter_valid_ratings(read_ratings(spark, ratings_path))
    return _write_splits(
        split.split_random(ratings, weights, seed),
        output,
        weights=list(weights),
        seed=seed,
    )


def write_exact_split(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    fraction: float = 0.8,
    seed: int = 0,
) -> Version:
    """Split valid ratings with an exact training ``fraction``, and write each set as a partition of ``split``."""
    ratings = matrix.filter_valid_ratings(read_ratings(spark, ratings_path))
    return _write_splits(
        split.split_exact(ratings, fraction, seed), output, fraction=fraction, seed=seed
    )


def _write_splits(df: DataFrame, output: str, **report) -> Version:
    with Store(df.sparkSession, output).publish(**report) as version:
        version.write("split", df, partition_by=["side"])
    return version


def write_utility_matrix(
    spark: SparkSession, ratings_path: str, output: str
) -> Version:
    """Deduplicate the log to the latest rating per user and movie, and write it as the ``matrix`` table."""
    with Store(spark, output).publish() as version:
        version.write(
            "matrix", matrix.utility_matrix(read_ratings(spark, ratings_path))
        )
    return version


def write_dense_index(spark: SparkSession, ratings_path: str, output: str) -> Version:
    """Map ids to contiguous zero-based indices, and write ``matrix`` with the ``users`` and ``movies`` mappings."""
    ratings = materialize(matrix.cells(read_ratings(spark, ratings_path)))
    user_index, movie_index = matrix.build_dense_ids(ratings)
    with Store(spark, output).publish() as version:
        user_index, movie_index = version.write("users", user_index), version.write(
            "movies", movie_index
        )
        version.write("matrix", matrix.with_dense_ids(ratings, user_index, movie_index))
    return version


def inspect_matrix(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    *,
    n: int = 10,
    fraction: float = 0.8,
    seed: int = 0,
) -> Version:
    """Report the matrix shape and split sizes, and write the top ``n`` training ``entries``."""
    ratings = split.split_fraction(
        matrix.to_interactions(read_ratings(spark, ratings_path)), fraction, seed
    )
    split_sizes = (
        F.expr(f"count_if(side = '{side}') AS n_{side}") for side in ("train", "test")
    )
    stats = (
        matrix.matrix_stats(ratings, *split_sizes).drop("n_ratings").first().asDict()
    )
    entries = matrix.top_entries(split.sides(ratings)[0], n)
    entries = entries.withColumns(
        {name: F.lit(value).cast("long") for name, value in stats.items()}
    )
    with Store(spark, output).publish(**stats) as version:
        version.write("entries", entries)
    return version
