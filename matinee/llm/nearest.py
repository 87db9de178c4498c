"""Approximate nearest neighbour search by Euclidean distance, with one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
Queries are replicated to every shard in blocks, and each task emits only the top k rows per query.
"""

import math
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import Columns, from_arrow
from matinee.llm import vantage_tree
from matinee.operators.skew import top_k
from matinee.sources.scratch import materialize_to_parquet

VALUES_PER_SHARD = 1 << 20
VALUES_PER_QUERY_BLOCK = 1 << 21
QUERIES_PER_SEARCH = 1_024
BRUTE_FORCE = 0.0
FACTORS = (1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 8.0, 12.0)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index: the points of all trees, one per row, and the shard count per vector dimension.

    Both the indexed table and the queries have the columns ``(vec_id, embedding)``; other columns are
    ignored. A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Rows with the same id and
    dimension are deduplicated, keeping the lexicographically smallest vector.
    """

    trees: DataFrame
    n_shards: dict[int, int]

    @classmethod
    def build(cls, vectors_df: DataFrame) -> "VectorIndex":
        """Build an index over all valid rows."""
        points_df = _prepare_vectors(vectors_df)
        n_shards = _count_groups_by_width(points_df, VALUES_PER_SHARD)
        sharded_df = points_df.selectExpr(
            "*", f"pmod(hash(id), {_width_lookup_sql(n_shards)}) AS shard"
        )
        schema = sharded_df.selectExpr(
            "*", "0L AS place", "0D AS radius"
        ).schema.toNullable()
        return cls(
            materialize_to_parquet(
                sharded_df.groupBy("width", "shard").applyInArrow(
                    _build_shard_tree, schema
                ),
                "vantage-trees",
            ),
            n_shards,
        )

    def search(self, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

        The query's own id is excluded, and neighbours are ranked by distance, then by lowest id. ``score``
        is the exact distance in double precision. The search is exact at ``factor`` 1. Larger factors prune
        more, and each score is at most ``factor`` times the true distance at its rank.
        """
        return self._lists(_prepare_vectors(queries), k, [factor]).drop("factor")

    def recall_by_factor(
        self, queries: DataFrame, k: int = 10, panel_size: int = 100
    ) -> dict[float, float]:
        """Measure recall against brute-force search for each of ``FACTORS`` on a sample of ``panel_size`` queries."""
        sample_df = materialize_to_parquet(
            _prepare_vectors(queries)
            .orderBy(F.xxhash64("id"), "width")
            .limit(panel_size),
            "panel",
        )
        pairs_by_factor = {factor: set() for factor in (BRUTE_FORCE, *FACTORS)}
        for row in self._lists(sample_df, k, list(pairs_by_factor)).collect():
            pairs_by_factor[row.factor].add((row.query_id, row.vec_id))
        ground_truth = pairs_by_factor.pop(BRUTE_FORCE)
        return {
            factor: (
                len(pairs & ground_truth) / len(ground_truth) if ground_truth else 1.0
            )
            for factor, pairs in pairs_by_factor.items()
        }

    def factor_for(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        panel_size: int = 100,
    ) -> float:
        """Return the largest factor before sampled recall first drops below ``recall``, defaulting to 1."""
        recalls = self.recall_by_factor(queries, k, panel_size)
        return max(
            takewhile(lambda factor: recalls[factor] >= recall, FACTORS), default=1.0
        )

    def _lists(self, queries: DataFrame, k: int, factors: list[float]) -> DataFrame:
        n_blocks_sql = _width_lookup_sql(
            _count_groups_by_width(queries, VALUES_PER_QUERY_BLOCK)
        )
        n_shards_sql = _width_lookup_sql(self.n_shards)
        replicated_queries_df = queries.selectExpr(
            "*",
            f"pmod(hash(id), {n_blocks_sql}) AS block",
            f"explode(sequence(0, {n_shards_sql} - 1)) AS shard",
        )
        replicated_trees_df = self.trees.selectExpr(
            "*", f"explode(sequence(0, {n_blocks_sql} - 1)) AS block"
        )
        tiles = replicated_trees_df.groupBy("width", "shard", "block").cogroup(
            replicated_queries_df.groupBy("width", "shard", "block")
        )
        candidates_df = tiles.applyInArrow(
            lambda tree, block: _search_tile(tree, block, k, factors),
            "factor double, query_id bigint, vec_id bigint, score double",
        )
        ranked_df = top_k(candidates_df, ["factor", "query_id"], ["score", "vec_id"], k)
        return ranked_df.select("factor", "query_id", "rank", "vec_id", "score")


def _prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite_sql = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, value -> value != 0)"
    )
    points_df = valid_df.selectExpr(
        "bigint(vec_id) AS id", "size(embedding) AS width", "embedding"
    )
    return points_df.groupBy("id", "width").agg(F.min("embedding").alias("vector"))


def _count_groups_by_width(
    points_df: DataFrame, values_per_group: int
) -> dict[int, int]:
    counts = points_df.groupBy("width").count().collect()
    return {
        width: math.ceil(count * width / values_per_group) for width, count in counts
    }


def _width_lookup_sql(counts_by_width: dict[int, int]) -> str:
    """Build a SQL expression that looks up a row's ``width`` in ``counts_by_width``, or is null if absent."""
    entries = ", ".join(f"{width}, {count}" for width, count in counts_by_width.items())
    return f"try_element_at(map({entries}), width)" if counts_by_width else "int(NULL)"


def _to_float64(points: pa.Table) -> Columns:
    columns = from_arrow(points)
    columns.vector = columns.vector.astype(np.float64)
    return columns


def _build_shard_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("id")
    order, radius = vantage_tree.build(_to_float64(shard).vector)
    columns = dict(zip(shard.column_names, shard.take(order).columns))
    return pa.table(columns | {"place": np.arange(len(order)), "radius": radius})


def _search_tile(
    tree: pa.Table, block: pa.Table, k: int, factors: list[float]
) -> pa.Table:
    results = [
        Columns(
            factor=np.zeros(0),
            query_id=np.zeros(0, int),
            vec_id=np.zeros(0, int),
            score=np.zeros(0),
        )
    ]
    if len(tree) and len(block):
        tree = _to_float64(tree.sort_by("place"))
        block = _to_float64(block)
        n_searches = len(block.id) * len(factors)
        for start in range(0, n_searches, QUERIES_PER_SEARCH):
            row_idx, factor_idx = np.divmod(
                np.arange(start, min(start + QUERIES_PER_SEARCH, n_searches)),
                len(factors),
            )
            queries = Columns(
                id=block.id[row_idx],
                vector=block.vector[row_idx],
                factor=np.array(factors, float)[factor_idx],
            )
            query_idx, ids, scores = vantage_tree.KnnSearch(tree, queries, k).run()
            results.append(
                Columns(
                    factor=queries.factor[query_idx],
                    query_id=queries.id[query_idx],
                    vec_id=ids,
                    score=scores,
                )
            )
    return pa.table(vars(Columns.concat(results)))
