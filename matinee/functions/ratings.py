"""Expressions over the ``user_id``, ``movie_id`` and ``rating`` columns of a rating row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BUCKETS = 10_000


def is_valid() -> Column:
    """Check that both ids are non-null and the rating is in [0, 5]. Never null; NaN sorts above 5 and is invalid."""
    return F.expr(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0 AND rating <= 5"
    )


def pair_hash(seed: int) -> Column:
    """Return a seeded hex digest of the (user, movie) pair, for a pseudorandom order independent of partitioning."""
    return F.expr(f"md5(concat('{seed:d}:', user_id, ':', movie_id))")


def pair_bucket(seed: int) -> Column:
    """Return the pair's hash bucket, uniformly distributed from 0 to ``HASH_BUCKETS - 1``."""
    leading_bits = F.conv(F.substring(pair_hash(seed), 1, 8), 16, 10).cast("long")
    return (leading_bits % HASH_BUCKETS).cast("int")
