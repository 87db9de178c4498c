"""Helpers for building small tables and comparing results."""

import inspect
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from matinee.plans.index import QUERIES
from matinee.sources.schemas import SCHEMAS


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of the input table ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL defined in a built-in query's module, or None if there is none."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def rmse(
    scored: pd.DataFrame, prediction_col: str = "prediction", rating_col: str = "rating"
) -> float:
    """Return the root mean squared error between two columns, ignoring rows where either is null."""
    return np.sqrt(((scored[prediction_col] - scored[rating_col]) ** 2).mean())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns and rows match, ignoring row order. ``tolerance`` applies only to floating-point columns."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_primitive(actual_col.type):
            assert (
                actual_col.type == expected_col.type
            ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            ][:2]
            assert (
                not mismatches
            ), f"{actual.take(mismatches).to_pylist()}, expected {expected.take(mismatches).to_pylist()}"


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 5)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    key_names = [str(i) for i in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
        )
    )
