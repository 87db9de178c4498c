"""Parsing and validation of raw CSV deliveries, given as ``(file_name, line_no, raw_line)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import csv_fields
from matinee.functions.genres import split_genres
from matinee.operators.skew import skew_safe_join
from matinee.sources.schemas import RATINGS_CSV


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into a ``status`` and, if that is ``ok``, typed values.

    Fields are mapped to columns using their own file's header. The status names the first check that
    fails: ``header``, ``fields``, ``id``, ``rating`` or ``timestamp``.
    """
    lines = lines.withColumn("fields", csv_fields.split_and_strip_fields("raw_line"))
    headers = lines.filter("line_no = 1").filter(
        F.array_sort("fields") == F.lit(sorted(RATINGS_CSV))
    )
    headers = headers.selectExpr("file_name", "fields AS header")
    records = skew_safe_join(
        lines.filter("line_no > 1"), headers, "file_name"
    ).selectExpr(
        "*",
        *(
            f"try_element_at(fields, int(array_position(header, '{name}'))) AS {column}"
            for name, (column, _) in RATINGS_CSV.items()
        ),
    )
    rating, ts = F.col("rating"), F.col("ts")
    status = (
        F.when(F.isnull("header"), "header")
        .when(F.size("fields") != len(RATINGS_CSV), "fields")
        .when(
            ~(
                csv_fields.is_integer(F.col("user_id"))
                & csv_fields.is_integer(F.col("movie_id"))
            ),
            "id",
        )
        .when(
            ~csv_fields.is_decimal(rating) | (rating.try_cast("double") > 5), "rating"
        )
        .when((ts != "") & ~csv_fields.is_integer(ts), "timestamp")
        .otherwise("ok")
    )
    cast_exprs = (
        f"if(status = 'ok', try_cast({name} AS {dtype}), NULL) AS {name}"
        for name, dtype in RATINGS_CSV.values()
    )
    return records.withColumn("status", status).selectExpr(
        "file_name", "line_no", "status", *cast_exprs, "raw_line"
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into a ``status`` (``fields``, ``id`` or ``ok``) and its three values."""
    records = lines.filter("line_no > 1").withColumn(
        "record", F.regexp_replace("raw_line", r"\r\z", "")
    )
    records = records.withColumns(
        {
            name: csv_fields.extract_quoted_field("record", position)
            for position, name in enumerate(("id", "title", "genres"), 1)
        }
    )
    status = (
        F.when(~csv_fields.has_three_fields(F.col("record")), "fields")
        .when(~csv_fields.is_integer(F.col("id")), "id")
        .otherwise("ok")
    )
    return records.withColumn("status", status).selectExpr(
        "file_name",
        "line_no",
        "status",
        "try_cast(id AS bigint) AS movie_id",
        "title",
        "genres",
        "raw_line",
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed values of the valid lines, with their source file and line number."""
    return parsed.filter("status = 'ok'").drop("status", "raw_line")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines in raw form, with the rejection reason in ``status``."""
    return parsed.filter("status != 'ok'").select(
        "file_name", "line_no", "status", "raw_line"
    )


def summarize_line_statuses(parsed_ratings: DataFrame) -> DataFrame:
    """Count the lines and sum the accepted ratings per file and status."""
    return parsed_ratings.groupBy("file_name", "status").agg(
        F.expr("count(*) AS n_lines"), F.expr("sum(rating) AS rating_sum")
    )


def merge_movie_lines(accepted_lines: DataFrame) -> DataFrame:
    """Deduplicate to one row per movie, with the title from its last line and the sorted union of its genres."""
    genre_names = accepted_lines.select(
        "*", F.posexplode(split_genres("genres")).alias("place", "name")
    )
    return genre_names.groupBy("movie_id").agg(
        F.expr("max_by(title, struct(file_name, line_no)) AS title"),
        F.expr("sort_array(collect_set(name)) AS genres"),
        F.expr("count_if(place = 0) AS n_lines"),
    )
