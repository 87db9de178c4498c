"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels import graph
from matinee.operators.grid import map_blocks
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the endpoints of ``(source, target)`` edges, using a member node as label.

    Each iteration contracts every node into whichever of itself and its neighbours has the lowest hash.
    This shrinks any graph by a constant factor (Boegeholz, Brand and Todor, 2020), so even a long chain
    takes logarithmically many iterations. Once at most ``EDGES_PER_TASK`` edges remain, they are solved
    in a single task.
    """
    edges = materialize(edges.filter("source != target"))
    contractions = []
    while edges.count() > EDGES_PER_TASK:
        directed_edges = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, other)"
        )
        hash_sql = f"xxhash64({len(contractions)}, {{}})".format
        component_expr = f"if({hash_sql('node')} < min({hash_sql('other')}), node, min_by(other, {hash_sql('other')})) AS component"
        contractions.append(
            materialize(directed_edges.groupBy("node").agg(F.expr(component_expr)))
        )
        for endpoint in ("source", "target"):
            edges = skew_safe_join(
                edges, contractions[-1].toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = edges.filter("new_source != new_target").selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        edges = materialize(edges.distinct())
    labels = map_blocks(
        edges.selectExpr("*", "0 AS block"),
        1,
        graph.components,
        "node bigint, component bigint",
    )
    for contraction in reversed(contractions):
        relabelled = skew_safe_join(
            contraction, labels.toDF("component", "final"), "component"
        )
        labels = materialize(
            relabelled.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels
