"""Clustering of ids that share many join keys, to colocate them in a block and reduce shuffle volume.

The functions take ``(id, via)`` entries, where ``via`` is the join key. An id's *anchor* is the join key
that labels its cluster. Anchors only affect partitioning, never results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize

MAX_IDS_PER_ANCHOR = 2_000


def initial_anchor(count_col: str) -> Column:
    """Return an aggregate that picks an id's most common join key, excluding hot keys shared by unrelated ids."""
    return F.expr(
        f"max(if({count_col} <= {MAX_IDS_PER_ANCHOR}, struct({count_col}, via), NULL)).via AS anchor"
    )


def assign_majority_anchors(entries: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return ``(id, anchor, entries)`` with the most frequent of the ``anchors`` of each id's join keys, if any."""
    votes = skew_safe_join(
        entries.select("id", "via"), anchors.selectExpr("id AS via", "anchor"), "via"
    )
    majority_anchor = F.expr(
        "max_by(anchor, if(anchor IS NULL, 0, count + hash(anchor) / 1e10)) AS anchor"
    )
    return (
        votes.groupBy("id", "anchor")
        .count()
        .groupBy("id")
        .agg(majority_anchor, F.expr("sum(count) AS entries"))
    )


def propagate_anchors(
    entries: DataFrame, anchors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run one round of label propagation from the ids; return the majority anchors of the ids and the join keys."""
    key_anchors = materialize(
        assign_majority_anchors(entries.selectExpr("via AS id", "id AS via"), anchors)
    )
    return (
        materialize(
            assign_majority_anchors(
                entries, key_anchors.filter(f"entries <= {MAX_IDS_PER_ANCHOR}")
            )
        ),
        key_anchors,
    )
