"""Streaming jobs that monitor prediction error and trending movies in the rating stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.numeric import SECONDS_PER_DAY, utc_date
from matinee.operators.matrix import PAIR_KEYS, filter_valid_ratings
from matinee.operators.means import MeanModel
from matinee.operators.skew import top_k
from matinee.sources.store import Version
from matinee.streaming.sinks import write_stream_to_store, materialize_batch


def monitor_errors(
    rating_stream: DataFrame,
    model_version: Version,
    output_path: str,
    *,
    watermark_delay: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track the daily error of the movie means saved in ``model_version``, deduplicating redelivered events."""
    events = filter_valid_ratings(rating_stream).filter("rating > 0").drop("ts")
    if watermark_delay:
        events = events.withWatermark("received_at", watermark_delay)

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        batch_df = materialize_batch(batch_df, version)
        predictions = MeanModel.load(model_version, batch_df).predict(batch_df)
        error_terms = predictions.withColumn(
            "received_date", utc_date("unix_seconds(received_at)")
        ).selectExpr(
            "received_date",
            "1L AS n_events",
            "bigint(item_mean IS NOT NULL) AS n_covered",
            "pow(nvl(item_mean, 0) - rating, 2) AS squared",
            "nvl(pow(item_mean - rating, 2), 0) AS squared_covered",
        )
        if "days" in version.tables:
            error_terms = error_terms.unionByName(version.read("days"))
        version.write(
            "days",
            error_terms.groupBy("received_date").agg(
                *(F.sum(c).alias(c) for c in error_terms.columns[1:])
            ),
        )

    return write_stream_to_store(
        events.dropDuplicates(["event_id", "received_at"]),
        output_path,
        process_batch,
        trigger_interval,
    )


def read_daily_errors(version: Version) -> DataFrame:
    """Read event counts and RMSE per UTC arrival date, for all events and for those with a prediction."""
    return version.read("days").selectExpr(
        "received_date",
        "n_events",
        "n_covered",
        "sqrt(squared / n_events) AS rmse",
        "sqrt(try_divide(squared_covered, n_covered)) AS rmse_covered",
    )


def track_trending_movies(
    rating_stream: DataFrame,
    output_path: str,
    *,
    k: int = 10,
    window_days: int = 7,
    watermark_delay: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``charts``, the top ``k`` movies by distinct raters per sliding window of ``window_days`` UTC days.

    Event time is the device timestamp. Events where it is more than a day from the arrival time are dropped.
    Counts never decrease, so the new top k can be computed from the previous top k and the updated counts.
    """
    valid_ts_expr = f"ts BETWEEN unix_seconds(received_at) - {SECONDS_PER_DAY} AND unix_seconds(received_at) + {SECONDS_PER_DAY}"
    events = filter_valid_ratings(rating_stream).filter(
        f"rating > 0 AND {valid_ts_expr}"
    )
    events = events.selectExpr(
        *PAIR_KEYS, f"timestamp_seconds(if({valid_ts_expr}, ts, NULL)) AS rated_at"
    )
    if watermark_delay:
        events = events.withWatermark("rated_at", watermark_delay)
    raters = events.select(
        F.window("rated_at", f"{window_days:d} days", "1 day"), *PAIR_KEYS
    ).dropDuplicates()
    counts = raters.groupBy("window", "movie_id").agg(F.expr("count(*) AS n_users"))
    counts = counts.select(
        utc_date("unix_seconds(window.start)").alias("window_start"),
        "movie_id",
        "n_users",
    )

    def get_top_movies(df: DataFrame) -> DataFrame:
        ranked = top_k(df, ["window_start"], [F.desc("n_users"), "movie_id"], k)
        return ranked.select("window_start", "rank", "movie_id", "n_users")

    def process_batch(batch_df: DataFrame, version: Version) -> None:
        top_movies = get_top_movies(batch_df)
        if "charts" in version.tables:
            candidates = top_movies.union(version.read("charts")).groupBy(
                "window_start", "movie_id"
            )
            top_movies = get_top_movies(
                candidates.agg(F.expr("max(n_users) AS n_users"))
            )
        version.write("charts", top_movies)

    return write_stream_to_store(
        counts, output_path, process_batch, trigger_interval, "update"
    )
