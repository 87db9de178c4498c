"""Streaming jobs that serve rating predictions and join requests to subsequent ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.numeric import floor_div
from matinee.operators.matrix import PAIR_KEYS, filter_valid_ratings
from matinee.operators.means import MeanModel, predict_pooled
from matinee.sources.store import Version
from matinee.streaming.sinks import (
    write_stream_to_parquet,
    write_stream_to_store,
    materialize_batch,
)

_HOUR_MICROS = 3_600_000_000


def serve_score_requests(
    requests: DataFrame,
    model_version: Version,
    output_path: str,
    *,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each request's pooled ``prediction`` and the user's ``own_rating`` to ``answers`` exactly once.

    ``model_version`` must contain a saved ``MeanModel``.
    """

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        pairs = materialize_batch(batch_df, version)
        version.append(
            "answers",
            predict_pooled(pairs, MeanModel.load(model_version, pairs)).drop(
                "n_raters", "n_pooled"
            ),
        )

    return write_stream_to_store(
        requests.select("request_id", *PAIR_KEYS),
        output_path,
        process_batch,
        trigger_interval,
    )


def collect_feedback(
    requests: DataFrame,
    rating_stream: DataFrame,
    output_path: str,
    *,
    within_hours: int = 24,
    watermark_delay: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each request to every rating of the same user-movie pair that arrives ``within_hours`` after it.

    The join key includes a time bucket as wide as the join window. This spreads a frequently requested and
    rated pair over many keys to limit skew, and compares each event only with requests close in time.
    """
    window_micros = within_hours * _HOUR_MICROS
    events = filter_valid_ratings(rating_stream).filter("rating > 0").drop("ts")
    if watermark_delay:
        requests = requests.withWatermark("requested_at", watermark_delay)
        events = events.withWatermark("received_at", watermark_delay)
    events = events.dropDuplicates(["event_id", "received_at"])
    events = events.withColumn(
        "slot", floor_div("unix_micros(received_at)", window_micros)
    )
    time_bucket = floor_div("unix_micros(requested_at)", window_micros)
    requests = requests.withColumn(
        "slot", F.explode(F.array(time_bucket, time_bucket + 1))
    )
    # The interval drives state eviction but depends on the session time zone; the exact cutoff is in microseconds.
    join_condition = F.expr(
        f"""request.user_id = event.user_id AND request.movie_id = event.movie_id AND request.slot = event.slot
            AND received_at >= requested_at AND received_at <= requested_at + INTERVAL {within_hours + 2:d} HOURS"""
    )
    matches = requests.alias("request").join(events.alias("event"), join_condition)
    matches = matches.withColumn(
        "delay", F.expr("unix_micros(received_at) - unix_micros(requested_at)")
    )
    matches = matches.filter(f"delay <= {window_micros}").selectExpr(
        "request_id",
        "event_id",
        "event.user_id",
        "event.movie_id",
        "rating",
        "delay div 1000000 AS delay_seconds",
    )
    return write_stream_to_parquet(matches, output_path, trigger_interval)
