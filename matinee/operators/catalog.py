"""Upserts and soft deletes for the movie catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_edit() -> Column:
    """Check that an edit has a ``movie_id`` and its kind is exactly ``upsert`` or ``delete``. Never null."""
    return F.expr(
        "movie_id IS NOT NULL AND coalesce(edit_kind IN ('upsert', 'delete'), false)"
    )


def to_stored_catalog(movies: DataFrame) -> DataFrame:
    """Convert movies to the stored schema, which tracks each movie's last edit and a soft-delete flag."""
    return movies.selectExpr(
        "movie_id",
        "title",
        "genres",
        "bigint(NULL) AS edit_id",
        "timestamp(NULL) AS edited_at",
        "false AS deleted",
    )


def compute_catalog_changes(stored_catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each movie's latest valid edit in the stored schema, if it is newer than the last one applied.

    Edits are ordered by ``edited_at``, with null as the oldest, and then by ``edit_id``.
    """
    latest_edits = (
        edits.filter(is_valid_edit())
        .groupBy("movie_id")
        .agg(
            F.expr(
                "max(struct(edited_at, edit_id, title, genres, edit_kind = 'delete' AS deleted)) AS edit"
            )
        )
        .select("movie_id", "edit.*")
    )
    applied_edits = stored_catalog.filter("edit_id IS NOT NULL").selectExpr(
        "movie_id", "struct(edited_at, edit_id) AS applied"
    )
    changes = latest_edits.join(applied_edits, "movie_id", "left").filter(
        "applied IS NULL OR struct(edited_at, edit_id) > applied"
    )
    return changes.select(stored_catalog.columns)


def get_active_movies(stored_catalog: DataFrame) -> DataFrame:
    """Return the movies that aren't deleted, each with the ``edit_id`` of its last edit."""
    return stored_catalog.filter("NOT deleted").select(
        "movie_id", "title", "genres", "edit_id"
    )
