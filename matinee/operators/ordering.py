"""Global row numbering and lookup by position, without a single-partition sort."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize

ROWS_TO_INSPECT = 10_000
NARROWING_SLICES = 256


def with_global_position(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with their zero-based ``position`` in ``order``, and the row count. Ties are broken arbitrarily.

    Each range partition is numbered by its own task; only one count per partition is collected to the driver.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    *starts, total = 0, *accumulate(size for *_, size in stats)
    offsets = [
        {"_range": partition_id, "_shift": start - min_serial}
        for (partition_id, min_serial, _), start in zip(stats, starts)
    ]
    offsets = pa.Table.from_pylist(
        offsets, pa.schema({"_range": pa.int32(), "_shift": pa.int64()})
    )
    joined = skew_safe_join(
        partitioned,
        df.sparkSession.createDataFrame(offsets),
        "_range",
        table_rows=len(stats),
    )
    return (
        joined.withColumn("position", F.expr("_serial + _shift")).drop(
            "_range", "_serial", "_shift"
        ),
        total,
    )


def find_row_at_position(
    df: DataFrame, order: Sequence[str], weight: str, position: int
) -> tuple[Row, int]:
    """Return the row at ``position`` when each row counts ``weight`` times, and the offset within that row.

    Rows must be unique on the ``order`` columns. The search repeatedly narrows to a single range partition
    until the target row is among the first ``ROWS_TO_INSPECT``.
    """
    while True:
        head = df.orderBy(*order).limit(ROWS_TO_INSPECT).collect()
        index, offset = locate_position([row[weight] for row in head], position)
        if index < len(head):
            return head[index], offset
        partitioned = df.repartitionByRange(NARROWING_SLICES, *order)
        partitioned = materialize(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        totals = sorted(partitioned.groupBy("_range").sum(weight).collect())
        index, position = locate_position([total for _, total in totals], position)
        df = partitioned.filter(f"_range = {totals[index][0]}").drop("_range")


def locate_position(sizes: Sequence[int], position: int) -> tuple[int, int]:
    """Given the sizes of consecutive segments, return the index of the one containing ``position`` and the offset in it."""
    starts = [0, *accumulate(sizes)]
    index = bisect_right(starts, position) - 1
    return index, position - starts[index]
