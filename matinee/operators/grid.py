"""Block-partitioned matrix multiplication over a grid of tasks.

Left ids are hashed into row blocks and right ids into column blocks. Each tile's task receives the
matching entries of its two blocks and computes complete sums for its pairs, so it can filter, rank or
aggregate them locally: pairs are never shuffled for aggregation. A movie rated by every user is spread
over all tiles, and a user who rated every movie over a whole row and column of tiles.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.kernels.arrays import Columns, from_arrow, to_arrow
from matinee.operators.locality import initial_anchor, propagate_anchors
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize

ENTRIES_PER_TILE = 4_000_000
# A Python worker's memory budget per tile, and the approximate size of an entry including its indexed copies.
BYTES_PER_TILE = 256_000_000
WORKING_BYTES_PER_ENTRY = 128
ROWS_PER_PORTION = 250_000
PRODUCTS_PER_TILE = 400_000_000
PAIRS_PER_TILE = 40_000_000
PRODUCTS_PER_HUB_ENTRY = 1_000
MAX_UNFILTERED_COPIES = 8
ANCHORS_PER_FULL_TILE = 4
MIN_PRODUCTS_TO_SPREAD = 10_000
PACKED = "packed_"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def block_id_sql(column: str, n_blocks: int, salt: str = "") -> str:
    """Return a SQL expression that hashes an id to its block, independent of its integer type."""
    return f"int(pmod(xxhash64(bigint({column}), '{salt}'), {n_blocks:d}))"


def count_rows(*tables: DataFrame) -> list[int]:
    """Count the rows of several tables in a single job."""
    tagged = reduce(
        DataFrame.union,
        (df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(tables)),
    )
    return list(
        tagged.selectExpr(
            *(f"count_if(tag = {tag})" for tag in range(len(tables)))
        ).first()
    )


def map_blocks(
    rows: DataFrame, n_blocks: int, kernel: Callable[..., Iterator], schema: str
) -> DataFrame:
    """Repartition rows by ``block`` and run ``kernel`` on each partition's columns."""
    return _run_kernel(
        rows,
        n_blocks,
        lambda batches: kernel(from_arrow(pa.Table.from_batches(batches))),
        schema,
    )


def cogroup_blocks(
    inputs: dict[str, DataFrame],
    n_blocks: int,
    kernel: Callable,
    schema: str,
    streamed: Sequence[str] = (),
) -> DataFrame:
    """Like ``map_blocks``, but for several tables, which ``kernel`` receives as keyword arguments.

    A task never loads the ``streamed`` inputs fully into memory. It calls ``kernel`` once per chunk of
    their ids, passing all rows for those ids along with the other inputs in full.

    A row with equal-length arrays in ``packed_<name>`` columns represents one row per element, and is
    exploded only after the shuffle. Another input must have those columns under their unprefixed names.
    """
    input_columns = [
        (name, [column.removeprefix(PACKED) for column in df.columns])
        for name, df in inputs.items()
    ]
    dtypes = {column: dtype for df in inputs.values() for column, dtype in df.dtypes}

    def align_schema(rows, tag):
        # Arrow conversion is very slow on long runs of null arrays, so pad with empty arrays instead.
        defaults = {
            name: f"cast({'array()' if 'array' in dtype else 'NULL'} AS {dtype})"
            for name, dtype in dtypes.items()
        }
        exprs = defaults | {name: name for name in rows.columns}
        return rows.selectExpr(
            *(f"{expr} AS {name}" for name, expr in exprs.items()), f"{tag}Y AS _part"
        )

    combined = reduce(
        DataFrame.union,
        (align_schema(df, tag) for tag, df in enumerate(inputs.values())),
    )

    def split_by_input(
        batches: Iterable[pa.RecordBatch], is_streamed: bool
    ) -> dict[str, Columns]:
        buffers = {
            name: [] for name, _ in input_columns if (name in streamed) == is_streamed
        }
        for batch in batches:
            for tag, (name, columns) in enumerate(input_columns):
                if name in buffers:
                    buffers[name].append(
                        batch.select(columns).filter(pc.equal(batch["_part"], tag))
                    )
        return {
            name: from_arrow(pa.Table.from_batches(buffers.pop(name)))
            for name in list(buffers)
        }

    if not streamed:
        return _run_kernel(
            combined,
            n_blocks,
            lambda batches: kernel(**split_by_input(batches, False)),
            schema,
        )

    def run_chunks(batches):
        chunks = (
            map(itemgetter(1), group)
            for _, group in groupby(
                _iter_numbered_batches(batches, size), itemgetter(0)
            )
        )
        buffered_inputs = split_by_input(next(chunks), False)
        for chunk in chunks:
            yield from kernel(**buffered_inputs, **split_by_input(chunk, True))

    size = ROWS_PER_PORTION
    streamed_tags = [list(inputs).index(name) for name in streamed]
    combined = combined.withColumn(
        "_turn", F.when(F.col("_part").isin(streamed_tags), F.col("id"))
    )
    return _run_kernel(combined, n_blocks, run_chunks, schema, order="_turn")


def _iter_numbered_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(chunk_id, batch)`` for rows sorted by ``_turn``.

    Rows with a null ``_turn`` form chunk 0. The rest are numbered from 1, and a new chunk starts at the
    first change of ``_turn`` after ``size`` rows.
    """
    chunk_id, n_rows = 1, 0
    for batch in batches:
        if not n_rows:
            n_nulls = batch["_turn"].null_count
            yield 0, batch[:n_nulls]
            batch = batch[n_nulls:]
        while len(batch):
            sort_keys = batch["_turn"].to_numpy()
            end = sort_keys.searchsorted(
                sort_keys[: max(size - n_rows, 1)][-1], side="right"
            )
            yield chunk_id, batch[:end]
            chunk_id, n_rows = (
                (chunk_id, n_rows + end) if end == len(batch) else (chunk_id + 1, 0)
            )
            batch = batch[end:]


@contextmanager
def resident_blocks(rows: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Persist rows partitioned by block, for reuse across ``map_with_resident_blocks`` calls."""
    resident = rows.repartitionById(n_blocks, "block").persist()
    try:
        yield resident
    finally:
        resident.unpersist()


def map_with_resident_blocks(
    rows: DataFrame, resident: DataFrame, n_blocks: int, kernel: Callable, schema: str
) -> DataFrame:
    """Like ``map_blocks`` on the union of both tables, but shuffle only ``rows``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run_block(shuffled_table, resident_table):
        results = kernel(
            Columns.concat([from_arrow(shuffled_table), from_arrow(resident_table)])
        )
        return pa.Table.from_batches(
            [to_arrow(result, arrow_schema) for result in results if len(result[0])],
            arrow_schema,
        )

    blocks = rows.repartitionById(n_blocks, "block").groupBy("block")
    return blocks.cogroup(resident.groupBy("block")).applyInArrow(
        run_block, output_schema
    )


def _run_kernel(
    rows: DataFrame,
    n_blocks: int,
    kernel: Callable,
    schema: str,
    order: str | None = None,
) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def run_block(batches):
        if (first_batch := next(batches, None)) is not None:
            for columns in kernel(chain([first_batch], batches)):
                if len(columns[0]):
                    yield to_arrow(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    blocks = rows.repartitionById(n_blocks, "block")
    return _explode_packed_columns(
        blocks.sortWithinPartitions(order) if order else blocks
    ).mapInArrow(run_block, output_schema)


def _explode_packed_columns(rows: DataFrame) -> DataFrame:
    packed_columns = [column for column in rows.columns if column.startswith(PACKED)]
    if not packed_columns:
        return rows
    exploded = rows.select(
        *rows.drop(*packed_columns).columns,
        F.inline_outer(F.arrays_zip(*packed_columns)),
    )
    column_map = {column.removeprefix(PACKED): column for column in packed_columns}
    return exploded.withColumns(
        {name: F.coalesce(name, column) for name, column in column_map.items()}
    ).drop(*packed_columns)


@dataclass(frozen=True)
class Grid:
    """A 2D partitioning with ``n_rows`` blocks of left ids and ``n_columns`` blocks of right ids.

    In a ``small`` grid, replicating whole blocks to their few tiles is cheaper than finding the matches first.
    Otherwise, an entry is sent only to tiles where its join key (``via``) has a match, and ids are hashed by
    their *anchor*, the most common join key of their cluster. Ids that share many keys are then colocated
    and match in few tiles. An anchor whose ids would overload those tiles is salted across as many blocks as
    its load requires. ``outgrows_a_tile`` is set when each side alone exceeds a tile's capacity; replication
    then costs more than two extra passes to refine the anchors.
    """

    n_rows: int
    n_columns: int
    small: bool = False
    outgrows_a_tile: bool = False
    row_anchors: DataFrame | None = None
    column_anchors: DataFrame | None = None

    @classmethod
    def dense(
        cls, spark: SparkSession, left_size: int, right_size: int, n_cells: int = 0
    ) -> "Grid":
        """Build a grid whose tiles each hold two whole blocks. Sizes are entry counts."""
        n_columns = _block_count(right_size)
        n_rows = max(
            _block_count(left_size),
            _block_count(n_cells / n_columns),
            parallelism(spark) // n_columns,
        )
        return cls(n_rows, n_columns)

    @classmethod
    def sparse(
        cls, left: DataFrame, right: DataFrame, *, lists_all_pairs: bool = False
    ) -> "Grid":
        """Build a grid for two tables of ``(id, via)`` entries, sized from their join key frequencies."""
        key_counts = _count_join_keys(left, right)
        grid = cls._sized(key_counts, lists_all_pairs)
        if grid.small:
            return grid
        row_anchors = grid._anchors(left, key_counts, "l", lists_all_pairs)
        column_anchors = (
            row_anchors
            if left is right
            else grid._anchors(right, key_counts, "r", lists_all_pairs)
        )
        return replace(grid, row_anchors=row_anchors, column_anchors=column_anchors)

    @classmethod
    def two_hops(cls, first: DataFrame, middle: DataFrame, right: DataFrame) -> "Grid":
        """Build a grid whose left entries are the id pairs from joining ``first`` with ``middle``.

        Those pairs are meant to be streamed through the tiles, so only the columns are sized for memory. Each
        grid row needs a replica of ``right``, so there are just enough rows for an upper bound on the pair count.
        """
        n_pairs = (
            _count_join_keys(first, middle).selectExpr("sum(l * r)").first()[0] or 1
        )
        n_right = right.count() or 1
        n_columns = _block_count(n_right)
        rows_for_cores = min(
            parallelism(right.sparkSession) // n_columns, math.ceil(n_pairs / n_right)
        )
        n_rows = max(math.ceil(n_pairs / n_columns / PAIRS_PER_TILE), rows_for_cores)
        if n_columns == 1:
            return cls(n_rows, n_columns, small=n_rows <= MAX_UNFILTERED_COPIES)
        grid = cls(n_rows, n_columns, outgrows_a_tile=True)
        return replace(
            grid,
            column_anchors=grid._anchors(right, _count_join_keys(right, right), "r"),
        )

    @classmethod
    def _sized(cls, key_counts: DataFrame, lists_all_pairs: bool = False) -> "Grid":
        totals = key_counts.selectExpr(
            "sum(l)", "sum(r)", "sum(l * r)", f"sum({_products(lists_all_pairs=False)})"
        )
        n_left, n_right, products, pruned_products = (
            value or 1 for value in totals.first()
        )
        tiles_for_compute = (
            products / PAIRS_PER_TILE
            if lists_all_pairs
            else pruned_products / PRODUCTS_PER_TILE
        )
        # An entry is only sent to tiles where it has a match, so the product count also bounds the entries.
        tiles_for_memory = min(
            _block_count(n_left) * _block_count(n_right),
            _block_count(products + n_left + n_right),
        )
        n_cores = parallelism(key_counts.sparkSession)
        n_tiles = n_cores * math.ceil(
            max(tiles_for_compute, tiles_for_memory) / n_cores
        )
        n_rows = n_tiles // min(
            max(int(math.sqrt(n_tiles * n_right / n_left)), 1), n_tiles
        )
        n_columns = n_tiles // n_rows
        blocks_fit = (
            max(n_left / n_rows, n_right / n_columns) <= 2 * _max_block_entries()
        )
        is_small = blocks_fit and max(n_rows, n_columns) <= MAX_UNFILTERED_COPIES
        return cls(
            n_rows,
            n_columns,
            is_small,
            outgrows_a_tile=min(n_left, n_right) > _max_block_entries(),
        )

    def to_rows(
        self, rows: DataFrame, meeting: DataFrame | None = None, same_ids: bool = False
    ) -> DataFrame:
        """Replicate left rows across the grid row of their ``id``.

        If ``meeting`` is given, a row skips tiles where that table has no entry with the same ``via``. Set
        ``same_ids`` when both sides have the same ids to ignore self-matches, so that the longest history
        isn't concentrated on the diagonal.
        """
        return self._tiled(
            self._copies(self._placed(rows, "_row"), "_column", meeting, same_ids),
            rows.columns,
        )

    def to_columns(
        self, rows: DataFrame, meeting: DataFrame | None = None, same_ids: bool = False
    ) -> DataFrame:
        """Replicate right rows across the grid column of their ``id``; see ``to_rows``."""
        return self._tiled(
            self._copies(self._placed(rows, "_column"), "_row", meeting, same_ids),
            rows.columns,
        )

    def to_tiles(self, pairs: DataFrame) -> DataFrame:
        """Route each ``(id, other_id)`` pair to the single tile that covers it."""
        return self._tiled(
            self._placed(self._placed(pairs, "_row"), "_column", "other_id"),
            pairs.columns,
        )

    def with_target(self, rows: DataFrame, key: str = "id") -> DataFrame:
        """Add ``target``, the grid column of the right id in ``key``."""
        return self._placed(rows, "_column", key).withColumnRenamed("_column", "target")

    def to_targets(self, rows: DataFrame) -> DataFrame:
        """Route each left row to the tile at the grid row of its ``id`` and its ``target`` column."""
        columns = rows.drop("target").columns
        return self._tiled(
            self._placed(rows.withColumnRenamed("target", "_column"), "_row"), columns
        )

    def run(
        self,
        kernel: Callable,
        schema: str,
        streamed: Sequence[str] = (),
        **inputs: DataFrame,
    ) -> DataFrame:
        """Run ``kernel`` on every tile of the routed ``inputs``; see ``cogroup_blocks``."""
        return cogroup_blocks(
            inputs, self.n_rows * self.n_columns, kernel, schema, streamed
        )

    def _axis(self, axis: str) -> tuple[int, DataFrame | None]:
        return (
            (self.n_rows, self.row_anchors)
            if axis == "_row"
            else (self.n_columns, self.column_anchors)
        )

    def _placed(self, rows: DataFrame, axis: str, key: str = "id") -> DataFrame:
        """Add the block index of ``key`` along an axis. Each axis has its own salt to avoid skew on the diagonal."""
        n_blocks, anchors = self._axis(axis)
        if anchors is None:
            return rows.selectExpr(
                "*", f"{block_id_sql(key, n_blocks, salt=axis)} AS {axis}"
            )
        base_block_sql = block_id_sql(f"coalesce(_anchor, {key})", n_blocks, salt=axis)
        offset_sql = (
            f"pmod(xxhash64(bigint({key})), least(nvl(_pieces, 1), {n_blocks}))"
        )
        with_anchors = skew_safe_join(
            rows, anchors.toDF(key, "_anchor", "_pieces"), key
        )
        return with_anchors.selectExpr(
            *rows.columns,
            f"int(({base_block_sql} + {offset_sql}) % {n_blocks}) AS {axis}",
        )

    def _anchors(
        self,
        entries: DataFrame,
        key_counts: DataFrame,
        side: str,
        lists_all_pairs: bool = False,
    ) -> DataFrame:
        """Return ``(id, anchor, pieces)``. An anchor's ids are hashed into ``pieces`` buckets in consecutive blocks.

        In the worst case an anchor's ids match only each other, so ``p`` buckets span ``p * p`` tiles. An anchor
        gets enough buckets for each to use only a fraction of a tile's memory, and for each of those tiles to
        have less than four times the average workload.
        """
        cost_sql = _products(lists_all_pairs)
        id_stats = skew_safe_join(
            entries.select("id", "via"), key_counts, "via"
        ).groupBy("id")
        id_stats = id_stats.agg(
            initial_anchor(side),
            F.expr("count(*) AS entries"),
            F.expr(f"sum({cost_sql} / {side}) AS products"),
        )
        id_stats = materialize(id_stats)
        if self.outgrows_a_tile:
            id_stats = materialize(
                id_stats.drop("anchor").join(
                    propagate_anchors(entries, id_stats)[0].drop("entries"), "id"
                )
            )
        loads = id_stats.groupBy("anchor").agg(
            F.expr("sum(entries) AS entries"), F.expr("sum(products) AS products")
        )
        average_sql = f"greatest(sum(products) / {max(self.n_rows, self.n_columns) ** 2}, {MIN_PRODUCTS_TO_SPREAD})"
        loads = loads.withColumn("average", id_stats.selectExpr(average_sql).scalar())
        buckets_for_compute = "floor(sqrt(products / average) + 1e-6)"
        buckets_for_memory = (
            f"ceil(entries * {ANCHORS_PER_FULL_TILE} / {_max_block_entries()})"
        )
        with_buckets = skew_safe_join(
            id_stats,
            loads.selectExpr(
                "anchor",
                f"greatest({buckets_for_compute}, {buckets_for_memory}) AS pieces",
            ),
            "anchor",
        )
        return materialize(
            with_buckets.where("anchor IS NOT NULL").select("id", "anchor", "pieces")
        )

    def _copies(
        self, rows: DataFrame, axis: str, meeting: DataFrame | None, same_ids: bool
    ) -> DataFrame:
        """Replicate each row to every block along an axis that needs it."""
        if meeting is None or self.small:
            return rows.selectExpr(
                "*", f"explode(sequence(0, {self._axis(axis)[0] - 1})) AS {axis}"
            )
        key_blocks = self._placed(meeting, axis).groupBy("via", axis)
        replicas = skew_safe_join(
            rows,
            key_blocks.agg(F.expr("if(min(id) = max(id), min(id), NULL) AS _only_id")),
            "via",
            "inner",
        )
        return replicas.where("_only_id IS DISTINCT FROM id") if same_ids else replicas

    def _tiled(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.selectExpr(*columns, f"_row * {self.n_columns} + _column AS block")


def colocate_by_key(rows: DataFrame, routed: DataFrame, key: str = "id") -> DataFrame:
    """Route rows only to the tiles where a ``routed`` row has the same key."""
    return skew_safe_join(
        rows, routed.select(key, "block").distinct(), key, "inner"
    ).select(*rows.columns, "block")


def _count_join_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(via, l, r)``: the frequency of each join key on the left and right sides."""
    if left is right:
        return (
            left.groupBy("via")
            .agg(F.expr("double(count(*)) AS l"))
            .selectExpr("*", "l AS r")
        )
    return _sum_join_key_counts(
        left.selectExpr("via", "1D AS l", "0D AS r").union(
            right.selectExpr("via", "0D", "1D")
        )
    )


def _sum_join_key_counts(key_counts: DataFrame) -> DataFrame:
    return key_counts.groupBy("via").agg(F.expr("sum(l) AS l"), F.expr("sum(r) AS r"))


def _products(lists_all_pairs: bool) -> str:
    """Return SQL for the cost of a join key. Tiles don't enumerate a hot key's pairs unless all pairs are required."""
    return (
        "l * r"
        if lists_all_pairs
        else f"least(l * r, (l + r) * {PRODUCTS_PER_HUB_ENTRY})"
    )


def _max_block_entries() -> int:
    """Return the maximum entries per side of a tile such that both sides fit in a worker's memory."""
    return min(ENTRIES_PER_TILE, BYTES_PER_TILE // (2 * WORKING_BYTES_PER_ENTRY))


def _block_count(n_entries: float) -> int:
    return max(math.ceil(n_entries / _max_block_entries()), 1)
