"""Helpers for running vectorized code over a DataFrame in small Arrow slices to bound Python worker memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.functions.names import unique_column_name
from matinee.kernels import arrays

SLICE_BYTES = 2 << 20
ROWS_PER_BATCH = 500


def batch_struct_udf(
    func: Callable[..., tuple], schema_ddl: str, *columns: str, once: bool = False
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF and return a struct column with schema ``schema_ddl``.

    ``func`` receives a slice of each column and returns one sequence of the same length per struct field.

    Spark evaluates the UDF a second time if a downstream filter references it. ``once`` prevents this by
    marking the UDF nondeterministic, which also blocks all predicate pushdown past it.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for column_slices in _iter_slices(batch.flatten()):
                yield _to_record_batch(
                    func(*column_slices), arrow_schema
                ).to_struct_array()

    udf = F.arrow_udf(process_batches, spark_schema)
    input_cols = (F.col(name).alias(f"_{i}") for i, name in enumerate(columns))
    return (udf.asNondeterministic() if once else udf)(F.struct(*input_cols))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name in place."""
    temp_col = unique_column_name("fields", df)
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame, func: Callable[..., tuple], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return a DataFrame with schema ``schema_ddl``.

    ``func`` receives a slice of each input column and returns the output columns, with any number of rows.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches):
        for batch in batches:
            for column_slices in _iter_slices(batch.columns):
                yield _to_record_batch(func(*column_slices), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition and return a DataFrame with schema ``schema_ddl``.

    ``func`` iterates over the partition's rows in order and yields output rows.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches):
        for batch in batches:
            for column_slices in _iter_slices(batch.columns):
                yield from zip(*(column.to_pylist() for column in column_slices))

    def process_batches(batches):
        buffer, buffer_size = [], 0
        for row in func(iter_rows(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) >= ROWS_PER_BATCH or buffer_size >= SLICE_BYTES:
                yield _to_record_batch(zip(*buffer), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield _to_record_batch(zip(*buffer), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Group flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def value_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64)


def concat_utf8_bytes(strings: pa.Array, separator: str = "") -> bytes:
    """Join ``strings`` with ``separator`` and return the UTF-8 bytes. The input must not contain nulls."""
    single_list = to_list_array(strings, np.array([len(strings)]))
    return (
        pc.binary_join(single_list, pa.scalar(separator, strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )


def find_string_indices(keys: pa.Array, table: pa.Array) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if absent.

    ``keys`` must be distinct and is expected to be much smaller than ``table``.
    """
    key_indices = pc.index_in(table, value_set=keys).fill_null(len(keys)).to_numpy()
    table_indices = np.full(len(keys) + 1, -1)
    table_indices[key_indices] = np.arange(len(table))
    return table_indices[:-1]


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` over consecutive segments of the given ``lengths``. Segments may be empty."""
    return np.diff(np.append(0, np.cumsum(values))[np.cumsum(lengths)], prepend=0)


def _iter_slices(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if not pa.types.is_primitive(column.type):
            row_sizes += value_lengths(column)
    for start, stop in arrays.batch_ranges(row_sizes, SLICE_BYTES):
        yield [_sanitize_utf8(column[start:stop]) for column in columns]


def _sanitize_utf8(column: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. Spark allows arbitrary bytes in strings, which would otherwise fail the job."""
    if column.type in (pa.string(), pa.large_string()):
        try:
            column.validate(full=True)
        except pa.ArrowInvalid:
            raw_values = column.cast(pa.large_binary()).to_pylist()
            return pa.array(
                [
                    None if data is None else data.decode(errors="replace")
                    for data in raw_values
                ],
                column.type,
            )
    return column


def _to_record_batch(columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = (
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    )
    return pa.record_batch(list(typed_columns), schema=schema)
