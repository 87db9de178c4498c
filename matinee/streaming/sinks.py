"""Exactly-once sinks for the streaming jobs: the versioned store and Parquet files."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matinee.session import scoped_settings
from matinee.sources import files
from matinee.sources.scratch import temporary_results
from matinee.sources.store import Store, Version

# State is unbounded without a watermark, so keep it off the JVM heap. Explicit session settings take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_stream_to_store(
    stream: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, Version], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish one store version per micro-batch, populated by ``process_batch(batch_df, version)``.

    All tables of a batch are committed atomically. Writes are idempotent: a batch replayed after a restart
    is skipped if its query ID and batch ID match the latest version's report. Intermediate results
    materialized during a batch are released when it ends.
    """
    spark = stream.sparkSession
    store = Store(spark, output_path)
    latest = store.latest()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal latest
        query_id = json.loads(
            files.read_text(spark, f"{output_path}/progress/metadata")
        )["id"]
        if latest and (
            latest.report.get("query_id"),
            latest.report.get("batch_id"),
        ) == (query_id, batch_id):
            # Stateful operators only commit their state once their output has been consumed.
            batch_df.count()
            return
        with store.publish_after(
            latest, query_id=query_id, batch_id=batch_id
        ) as version, temporary_results(spark):
            process_batch(batch_df, version)
        latest = version

    return _start_query(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        output_path,
        trigger_interval,
    )


def materialize_batch(batch_df: DataFrame, version: Version) -> DataFrame:
    """Write the micro-batch to a table so it can be reused and joined with adaptive query execution."""
    return version.write("last_batch", batch_df)


def write_stream_to_parquet(
    stream: DataFrame, output_path: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the stream to Parquet files, which can be read with ``read_committed_rows``."""
    writer = stream.writeStream.format("parquet").option("path", f"{output_path}/rows")
    return _start_query(stream.sparkSession, writer, output_path, trigger_interval)


def read_committed_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the rows committed by ``write_stream_to_parquet``."""
    return spark.read.parquet(f"{output_path}/rows")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with scoped_settings(spark, ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{output_path}/progress")
            .trigger(**trigger)
            .start()
        )
