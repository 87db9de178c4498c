"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

RENAME_THREADS = 32


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, or None if there is no match."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the size of a single file in bytes, or None for a directory or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make {temp_dir}")
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in ``directory`` that end in ``old_suffix`` to end in ``new_suffix``.

    Renames run concurrently because object stores implement each one as a slow copy.
    """
    fs, hadoop_path = _resolve_path(spark, directory)
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def rename(path: str) -> None:
        if not fs.rename(
            to_hadoop_path(path),
            to_hadoop_path(path.removesuffix(old_suffix) + new_suffix),
        ):
            raise OSError(f"Could not rename {path}")

    paths = (status.getPath().toString() for status in fs.listStatus(hadoop_path))
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(rename, (path for path in paths if path.endswith(old_suffix))))
