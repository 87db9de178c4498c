"""Neighbour selection rules based on similarity thresholds."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.similarity import admitted_sets
from matinee.operators.grid import Grid
from matinee.operators.similarity import route_vectors_to_tiles, drop_zero_vectors

SIMILARITY_MARGIN = 0.0001


@dataclass(frozen=True)
class NeighborRule:
    """Selects users whose similarity is ``above`` the threshold, or ``differs`` from it, by more than ``margin``.

    ``differs`` accepts negative similarities, so weighted ratings may fall outside the rating scale.
    ``above`` with a threshold of at least 0 gives true weighted means. ``all`` accepts every user.
    """

    kind: Literal["differs", "above", "all"] = "differs"
    threshold: float = 0.0
    margin: float = SIMILARITY_MARGIN

    def __post_init__(self):
        if self.kind not in ("differs", "above", "all"):
            raise ValueError(f"Unknown neighbour rule {self.kind!r}")

    def admits(self, similarity: Column | float) -> Column | bool:
        """Return whether a user with this similarity is a neighbour."""
        delta = similarity - self.threshold
        if self.kind == "differs":
            return (delta > self.margin) | (delta < -self.margin)
        return delta > (self.margin if self.kind == "above" else -math.inf)

    def bands(self) -> list[tuple[int, tuple[int, float]]]:
        """Return the accepted non-zero similarities as ranges ``sign * similarity > lower_bound`` to add or subtract."""
        if self.kind == "all":
            return [(1, (1, 0.0)), (1, (-1, 0.0))]
        terms = []
        for sign in (1, -1) if self.kind == "differs" else (1,):
            lower_bound = sign * self.threshold + self.margin
            terms.append((1, (sign, max(lower_bound, 0.0))))
            if lower_bound < 0:
                terms += [(1, (-sign, 0.0)), (-1, (-sign, -lower_bound))]
        return terms


SIGNED_RULE = NeighborRule("differs")
POSITIVE_RULE = NeighborRule("above")
OVERLAP_RULE = NeighborRule("above", margin=0.0)


def select_neighbors(
    similarity: DataFrame, rule: NeighborRule = SIGNED_RULE
) -> DataFrame:
    """Filter a similarity table to the rows that satisfy the rule."""
    return similarity.filter(rule.admits(F.col("similarity")))


def collect_neighbor_sets(vectors: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Return one row per user with their full ``differs`` and ``above`` sets and ``n_all``, the count of other users.

    This report is meant for inspection; for downstream processing, ``select_neighbors`` returns a row per neighbour.
    Each tile emits its partial set as a single array, so pairs are never materialized as rows.
    """
    rules = [NeighborRule(kind, threshold) for kind in ("differs", "above")]
    users = vectors.select("id", "norm2").distinct()
    if any(rule.admits(0.0) for rule in rules):
        # Users with no overlap are neighbours too; a shared zero-weight entry makes them match in the join.
        dummy_entries = users.selectExpr(
            "id", "-1L AS via", "0D AS rating", "0D AS weight", "norm2"
        )
        vectors = vectors.unionByName(dummy_entries)
    else:
        vectors = drop_zero_vectors(vectors)
    grid = Grid.sparse(vectors, vectors, lists_all_pairs=True)
    partial_sets = grid.run(
        partial(admitted_sets, rules=[rule.admits for rule in rules]),
        ", ".join(
            ["user_id bigint", *(f"{rule.kind} array<bigint>" for rule in rules)]
        ),
        **route_vectors_to_tiles(grid, vectors, vectors),
    )
    all_users = users.selectExpr("id AS user_id")
    combined = partial_sets.unionByName(
        all_users, allowMissingColumns=True
    ).repartition(grid.n_rows * grid.n_columns, "user_id")
    agg_exprs = (
        F.sort_array(F.flatten(F.collect_list(rule.kind))).alias(rule.kind)
        for rule in rules
    )
    neighbor_sets = combined.groupBy("user_id").agg(*agg_exprs)
    return neighbor_sets.withColumn(
        "n_all", all_users.selectExpr("count(*) - 1").scalar()
    )
