"""Skew-resistant join and top-k operators for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from matinee.functions.names import unique_column_name

MAX_BROADCAST_ROWS = 500_000
RANK_SALT_BUCKETS = 256


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small, and otherwise splits skewed
    partitions of ``df``. It only splits them when the join has its own shuffles: not when ``lookup_df``
    was just aggregated by the key, nor when the result is about to be. Adding a hash of the keys as an
    extra join key gives the join a partitioning that no adjacent operator shares.

    AQE may learn that ``lookup_df`` is small only after shuffling ``df``. Pass its row count as
    ``table_rows``, if known, to avoid that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), keys, how)
    hash_col = unique_column_name("route", df, lookup_df)
    return (
        _with_key_hash(df, keys, hash_col)
        .join(_with_key_hash(lookup_df, keys, hash_col), [*keys, hash_col], how)
        .drop(hash_col)
    )


def _with_key_hash(df: DataFrame, keys: list[str], hash_col: str) -> DataFrame:
    """Add a hash of the keys. Integers are cast to bigint, as equal values of different widths can hash differently."""
    key_exprs = (
        f"bigint({key})" if isinstance(df.schema[key].dataType, IntegralType) else key
        for key in keys
    )
    return df.selectExpr("*", f"hash({', '.join(key_exprs)}) AS {hash_col}")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank``.

    For small ``k``, Spark limits every group to ``k`` rows before the shuffle. Above its window group
    limit threshold, a salted pass runs first so that no single task receives an entire hot group.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(RANK_SALT_BUCKETS))
        df = _top_k_by_window(df, [*keys, salt], order_by, k).drop("rank")
    return _top_k_by_window(df, keys, order_by, k)


def _top_k_by_window(
    df: DataFrame, keys: Sequence, order_by: Sequence, k: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k:d}")
