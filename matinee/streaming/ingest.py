"""Streaming jobs that ingest ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators import deliveries
from matinee.operators.matrix import PAIR_KEYS, filter_valid_ratings
from matinee.sources.lines import with_line_numbers
from matinee.sources.scratch import materialize
from matinee.sources.store import Version
from matinee.streaming.sinks import write_stream_to_store


def ingest_rating_files(
    lines: DataFrame, output_path: str, *, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append incoming rating files to ``ratings`` and ``rejected``, with counts per file and status in ``tally``.

    ``lines`` comes from ``stream_lines``. Each file must arrive complete, since its header defines the columns.
    """

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        parsed = materialize(deliveries.parse_rating_lines(with_line_numbers(batch_df)))
        version.append("ratings", deliveries.get_accepted_lines(parsed))
        version.append("rejected", deliveries.get_rejected_lines(parsed))
        version.append("tally", deliveries.summarize_line_statuses(parsed))

    return write_stream_to_store(lines, output_path, process_batch, trigger_interval)


def maintain_rating_matrix(
    rating_stream: DataFrame, output_path: str, *, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest event for each user-movie pair into ``ratings``. A rating of 0 is a tombstone.

    Ties on ``ts`` are broken by highest rating, then by lowest ``event_id``.
    """
    latest_events = (
        filter_valid_ratings(rating_stream)
        .groupBy(*PAIR_KEYS)
        .agg(F.expr("max(struct(ts, rating, ~event_id AS reversed)) AS w"))
    )
    latest_events = latest_events.selectExpr(
        *PAIR_KEYS, "w.rating AS rating", "w.ts AS ts", "~w.reversed AS event_id"
    )
    return write_stream_to_store(
        latest_events,
        output_path,
        lambda batch_df, version: version.upsert("ratings", batch_df, PAIR_KEYS),
        trigger_interval,
        "update",
    )
