"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.session import scoped_settings
from matinee.sources.files import temporary_folder

RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_temp_dir: ContextVar[str | None] = ContextVar("temporary_home", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="matinee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no caller-specified location."""
    return f"{shared_folder(spark)}/matinee/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating lineage and cleaning up shuffle files."""
    return _materialize_in(_temp_dir.get(), rows)


def materialize_to_parquet(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table. Use this for results that are large or only partially read.

    Upstream shuffle files are cleaned up as soon as the table is written.
    """
    return _write_table(rows, new_workspace_path(rows.sparkSession, name))


@contextmanager
def temporary_results(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Redirect this thread's ``materialize`` calls to compressed temporary tables that are deleted on exit.

    Spark only deletes checkpoints during a later garbage collection, if at all, so they would accumulate across
    a job's steps. Yields a function that materializes in the enclosing scope, for results that must outlive
    this context.
    """
    materialize_in_outer_scope = partial(_materialize_in, _temp_dir.get())
    with temporary_folder(spark, f"{shared_folder(spark)}/matinee") as folder:
        token = _temp_dir.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _temp_dir.reset(token)


@contextmanager
def relay(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` for loop state, keeping only the latest state on disk.

    Each DataFrame it returns stays readable until the next call completes or the context exits.
    """
    with ExitStack() as cleanup_stack:

        def checkpoint_state(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all(), scoped_settings(spark, RELEASE_SHUFFLES):
                folder = cleanup_stack.enter_context(
                    temporary_folder(spark, f"{shared_folder(spark)}/matinee")
                )
                rows.write.parquet(f"{folder}/state", compression="none")
            return spark.read.schema(rows.schema).parquet(f"{folder}/state")

        yield checkpoint_state


def _materialize_in(folder: str | None, rows: DataFrame) -> DataFrame:
    if folder:
        return _write_table(rows, f"{folder}/{uuid.uuid4().hex}")
    shared_folder(rows.sparkSession)
    with scoped_settings(rows.sparkSession, RELEASE_SHUFFLES):
        # The setting only affects DataFrames created while it is enabled, hence the select("*").
        return rows.select("*").checkpoint()


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    with scoped_settings(rows.sparkSession, RELEASE_SHUFFLES):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
