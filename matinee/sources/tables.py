"""Readers for Parquet tables and CSV files with a header row."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.genres import split_genres
from matinee.sources import files
from matinee.sources.schemas import MOVIES_CSV, RATINGS_CSV, SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data at ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table_name``."""
    if files.get_file_size(spark, path) is not None:
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a flat or partitioned directory of Parquet files."""
    path = path.rstrip("/")
    return path.endswith(".parquet") or any(
        files.find_last_match(spark, f"{path}/{'*=*/' * depth}*.parquet")
        for depth in range(4)
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, movie_id, rating, ts)`` from a Parquet table or from headed CSV."""
    if not is_parquet(spark, path):
        return _read_csv(spark, path, RATINGS_CSV, multiLine=False)
    return read_parquet(spark, path, "ratings").select(
        "user_id", "movie_id", "rating", "ts"
    )


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(movie_id, title, genres)`` from Parquet or from CSV with a header row. Genres are pipe-delimited.

    Duplicate movies in CSV are merged, keeping the last title and all genres. CSV cannot distinguish missing
    genres from an empty genre name, so they count as ``Other``, whereas a null in Parquet means no genres.
    """
    if is_parquet(spark, path):
        return read_parquet(spark, path, "movies").select("movie_id", "title", "genres")
    raw_df = _read_csv(spark, path, MOVIES_CSV, multiLine=True)
    raw_df = raw_df.selectExpr(
        "*", "struct(input_file_name(), monotonically_increasing_id()) AS place"
    )
    grouped = raw_df.filter("movie_id IS NOT NULL").fillna("").groupBy("movie_id")
    return grouped.agg(
        F.expr("max_by(title, place) AS title"),
        F.expr("array_join(sort_array(collect_set(genres)), '|') AS genres"),
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_movies``, but with ``genres`` split into an array of names, as the operators expect."""
    return read_movies(spark, path).withColumn("genres", split_genres("genres"))


def read_vocabulary(spark: SparkSession, path: str) -> list[str]:
    """Read the genre names from a ``genre_slots`` table, ordered by slot."""
    return [
        row.genre for row in sorted(read_parquet(spark, path, "genre_slots").collect())
    ]


def _read_csv(
    spark: SparkSession,
    path: str,
    column_mapping: dict[str, tuple[str, str]],
    **options,
) -> DataFrame:
    """Read CSV, mapping columns by header name. Malformed values become null; mismatched headers fail the read."""
    options |= {"header": True, "escape": '"', "enforceSchema": False}
    header = spark.read.csv(path, **options).columns
    if missing := [name for name in column_mapping if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}")
    schema = ", ".join(
        f"`{name}` {column_mapping[name][1] if name in column_mapping else 'string'}"
        for name in header
    )
    df = spark.read.csv(path, schema=schema, **options)
    return df.selectExpr(
        *(f"`{name}` AS {column}" for name, (column, _) in column_mapping.items())
    )
