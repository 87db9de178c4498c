"""Deterministic train/test splits.

Both splits order rows by a seeded hash of their (user, movie) pair. Unlike ``DataFrame.randomSplit``,
they give the same result under any partitioning and across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.ratings import HASH_BUCKETS, pair_bucket, pair_hash
from matinee.operators.ordering import locate_position, find_row_at_position

_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
_SHUFFLE_ORDER = {
    "digest": "string",
    "ts": "long",
    "rating": "double",
    "user_id": "long",
    "movie_id": "long",
}


class SplitStats(NamedTuple):
    """The ``shape`` of the rating matrix indexed by raw ids, and the train and test row counts."""

    shape: list[int | None]
    n_train: int
    n_test: int


def split_random(
    ratings: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 0
) -> DataFrame:
    """Add a hash ``bucket`` and a train/test ``side`` to each row, in approximately the given proportions.

    All rows of a (user, movie) pair get the same ``side``.
    """
    train_weight, test_weight = weights
    if min(train_weight, test_weight) < 0 or train_weight + test_weight <= 0:
        raise ValueError(
            f"weights must be non-negative and not both zero, not {weights}"
        )
    cutoff = round(HASH_BUCKETS * train_weight / (train_weight + test_weight))
    return ratings.withColumn("bucket", pair_bucket(seed)).withColumn(
        "side", _split_label(F.expr(f"bucket < {cutoff}"))
    )


def split_fraction(
    ratings: DataFrame, fraction: float = 0.8, seed: int = 0
) -> DataFrame:
    """Run ``split_random`` with approximately ``fraction`` of the pairs in the training set."""
    return split_random(ratings, (fraction, 1 - fraction), seed)


def split_exact(ratings: DataFrame, fraction: float = 0.8, seed: int = 0) -> DataFrame:
    """Add a ``side`` to valid rating rows, with exactly ``floor(fraction * n)`` of them in the training set."""
    return split_exact_with_stats(ratings, fraction, seed)[0]


def split_exact_with_stats(
    ratings: DataFrame, fraction: float = 0.8, seed: int = 0
) -> tuple[DataFrame, SplitStats]:
    """Return the ``split_exact`` result and the statistics collected while computing it.

    This avoids a global sort. A histogram of digest prefixes locates the bin that contains the cutoff,
    and that bin is searched for the first test row. All other rows are labeled by comparison with it.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    hashed = ratings.select(*_COLUMNS, pair_hash(seed).alias("digest"))
    bin_stats = hashed.groupBy(F.expr("left(digest, 3)")).agg(
        F.count("*"), F.max("user_id"), F.max("movie_id")
    )
    histogram = sorted(bin_stats.collect())
    n_rows = sum(row[1] for row in histogram)
    shape = [
        max((row[col_index] + 1 for row in histogram), default=None)
        for col_index in (2, 3)
    ]
    n_train = training_size(n_rows, fraction)
    return _split_at_cutoff(hashed, histogram, n_train), SplitStats(
        shape, n_train, n_rows - n_train
    )


def _split_at_cutoff(df: DataFrame, histogram: list, n_train: int) -> DataFrame:
    bin_index, offset = locate_position([row[1] for row in histogram], n_train)
    if bin_index == len(histogram):
        return df.selectExpr(*_COLUMNS, "'train' AS side")

    bin_rows = (
        df.filter(f"left(digest, 3) = '{histogram[bin_index][0]}'")
        .groupBy(*_SHUFFLE_ORDER)
        .count()
    )
    cutoff_row, n_train_duplicates = find_row_at_position(
        bin_rows, list(_SHUFFLE_ORDER), "count", offset
    )
    cutoff_values = {
        name: F.lit(cutoff_row[name]).cast(dtype).alias(name)
        for name, dtype in _SHUFFLE_ORDER.items()
    }
    sort_key = F.struct(*_SHUFFLE_ORDER)
    cutoff_key = F.struct(*cutoff_values.values())
    if n_train_duplicates == 0:
        return df.select(*_COLUMNS, _split_label(sort_key < cutoff_key))

    # The cutoff falls among exact duplicates. No column distinguishes them, so regenerate and label them by index.
    duplicates = df.sparkSession.range(cutoff_row["count"])
    duplicates = duplicates.select(
        *(cutoff_values[name] for name in _COLUMNS),
        _split_label(F.col("id") < n_train_duplicates),
    )
    return (
        df.filter(sort_key != cutoff_key)
        .select(*_COLUMNS, _split_label(sort_key < cutoff_key))
        .union(duplicates)
    )


def training_size(n_rows: int, fraction: float) -> int:
    """Return ``floor(fraction * n_rows)``, treating ``fraction`` as an exact decimal to avoid floating-point error."""
    return math.floor(Fraction(str(fraction)) * n_rows)


def sides(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split, without the ``bucket`` and ``side`` columns."""
    train, test = (
        split_df.filter(f"side = '{side}'").drop("bucket", "side")
        for side in ("train", "test")
    )
    return train, test


def with_folds(ratings: DataFrame, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Add a 0-based ``fold`` to each row. Folds are equal ranges of the ``split_random`` hash buckets."""
    return ratings.withColumn(
        "fold", F.floor(pair_bucket(seed) * n_folds / HASH_BUCKETS).cast("int")
    )


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test").alias("side")
