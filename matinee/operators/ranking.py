"""Ranked list operations: top-k selection, title lookup and joining lists to requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import ranking_order
from matinee.operators.skew import skew_safe_join, top_k

DEFAULT_LIST_SIZE = 10

UserFilter = DataFrame | Sequence[int] | None
"""The users to include: a table with a ``user_id`` column, a list of ids, or None for all users."""


def filter_users(
    df: DataFrame, users: UserFilter, column: str = "user_id"
) -> DataFrame:
    """Keep the rows whose ``column`` matches one of the given users."""
    if users is None:
        return df
    if isinstance(users, DataFrame):
        return skew_safe_join(
            df, users.selectExpr(f"user_id AS {column}").distinct(), column, "left_semi"
        )
    return df.filter(F.col(column).isin(list(users)))


def rank_predictions(
    predictions: DataFrame, k: int = DEFAULT_LIST_SIZE, score: str = "prediction"
) -> DataFrame:
    """Return each user's top ``k`` movies by ``score``, with their ``rank``."""
    return top_k(predictions, ["user_id"], ranking_order(score, "movie_id"), k)


def attach_titles(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each movie's ``title``, null if it isn't in the catalogue."""
    return skew_safe_join(
        ranked, catalog.select("movie_id", "title"), "movie_id"
    ).select(*ranked.columns, "title")


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff each user's lists: return every movie in either, with its ``old_rank``, new columns and ``outcome``."""
    joined = old.selectExpr("user_id", "movie_id", "rank AS old_rank").join(
        new, ["user_id", "movie_id"], "full"
    )
    return joined.selectExpr(
        "*",
        """CASE WHEN old_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
                WHEN rank != old_rank THEN 'moved' ELSE 'same' END AS outcome""",
    )


def merge_tile_top_k(
    candidates: DataFrame, n_tiles: int, k: int | None, rounded: bool = True
) -> DataFrame:
    """Merge the ``(id, rank, other_id, score)`` lists from ``n_tiles`` tiles into one ranked list per id.

    If ``k`` is None, list lengths vary by id and the caller must truncate them.
    """
    if n_tiles == 1:
        return candidates
    order = (
        ranking_order("score", "other_id") if rounded else [F.desc("score"), "other_id"]
    )
    if k is None:
        return candidates.withColumn(
            "rank", F.row_number().over(Window.partitionBy("id").orderBy(*order))
        )
    return top_k(candidates, ["id"], order, k)


def filter_valid_requests(list_requests: DataFrame) -> DataFrame:
    """Fill in defaults for ``list_size`` and ``threshold``, and drop invalid list requests."""
    with_defaults = list_requests.selectExpr(
        "request_id",
        "user_id",
        f"coalesce(list_size, {DEFAULT_LIST_SIZE}) AS list_size",
        "coalesce(threshold, 0) AS threshold",
    )
    return with_defaults.filter(
        "user_id IS NOT NULL AND list_size > 0 AND NOT isnan(threshold)"
    )


def join_lists_to_requests(
    requests: DataFrame, lists: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each request to the first ``list_size`` rows of the list with matching ``keys``.

    Many requests share one list, computed at the largest requested size. Ranks are joined in pages
    that double in size, so a small request never scans all of a long list.
    """
    request_pages = requests.selectExpr(
        "*", "explode(sequence(1, length(bin(list_size)))) AS _page"
    )
    paged_lists = lists.selectExpr("*", "length(bin(rank)) AS _page")
    return (
        skew_safe_join(request_pages, paged_lists, [*keys, "_page"], "inner")
        .filter("rank <= list_size")
        .drop("_page")
    )
