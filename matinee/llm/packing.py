"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver. ``patterns`` turns it into a packing plan
whose size is bounded by the capacity, and each piece is assigned a slot by its rank among pieces of the
same length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name
from matinee.kernels import arrays
from matinee.llm.batches import (
    value_lengths,
    map_batches,
    batch_struct_udf,
    expand_struct,
)
from matinee.llm.bpe import BytePairTokenizer
from matinee.llm.patterns import SequenceLayout, plan_sequences
from matinee.sources.scratch import materialize_to_parquet

TOKEN_ID_DTYPE = np.dtype("<u4")
GROUPS_PER_PARTITION = 16


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer: BytePairTokenizer, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``(doc_id, piece, start, length, ids)``. Other columns are ignored.

    ``end_id`` is appended to every document, so null or empty text yields only that id. A document is
    split only if it exceeds ``capacity``, into full pieces and a remainder. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    """

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array):
        encoded = tokenizer.encode(texts)
        n_tokens = value_lengths(encoded)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(n_tokens), end_id
        ).astype(TOKEN_ID_DTYPE)
        n_pieces = n_tokens // capacity + 1
        row_idx = np.arange(len(texts)).repeat(n_pieces)
        piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[row_idx] + 1 - piece_idx * capacity, capacity)
        piece_bytes = [
            piece_ids.tobytes() for piece_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        return (
            doc_ids.take(row_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            piece_bytes,
        )

    schema_ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs_df.select("doc_id", "text"), tokenize_and_split, schema_ddl)


def pack(pieces_df: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in a DataFrame with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own slot,
    including duplicates and rows with a null id. Pieces of equal length are assigned by a hash of their
    id, so the result is deterministic. Raises ``ValueError`` if any length is not between 1 and ``capacity``.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize_to_parquet(pieces_df, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces_df.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity:d}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    group_counts = _groups_per_length(
        histogram,
        GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    first_group_sql, count = (
        f"from_json('{lookup.tolist()}', 'array<int>')[length]"
        for lookup in (arrays.start_offsets(group_counts), group_counts)
    )
    group_col = unique_column_name("group", pieces_df)
    rank_col = unique_column_name("rank", pieces_df)
    grouped_df = pieces_df.withColumn(
        group_col, F.expr(f"{first_group_sql} + pmod(hash(doc_id, piece), {count})")
    )
    group_sizes = np.zeros(group_counts.sum(), np.int64)
    for group_id, size in grouped_df.groupBy(group_col).count().collect():
        group_sizes[group_id] = size

    ranked_df = grouped_df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(group_col).orderBy("doc_id", "piece"))
        - 1,
    )
    assign_slots = partial(
        _assign_slots,
        group_starts=arrays.start_offsets(group_sizes),
        slots=_build_slot_runs(plan_sequences(histogram)),
    )
    return expand_struct(
        ranked_df,
        batch_struct_udf(
            assign_slots, "sequence_id bigint, offset bigint", group_col, rank_col
        ),
    ).drop(group_col, rank_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces into ``(sequence_id, doc_ids, offsets, ids)``, with one start offset per piece."""
    parts_df = packed_df.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    return parts_df.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
    )


def _groups_per_length(histogram: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the number of hash groups used to rank the pieces of each length.

    To avoid skew, groups are sized to hold at most ``1 / n_groups`` of all pieces and of all tokens. The
    token limit matters because a few long pieces can account for most of the bytes.
    """
    token_counts = histogram * np.arange(len(histogram))
    fraction = np.maximum(
        histogram / max(histogram.sum(), 1), token_counts / max(token_counts.sum(), 1)
    )
    return np.ceil(fraction * n_groups).astype(np.int64)


def _build_slot_runs(layouts: list[SequenceLayout]) -> arrays.Columns:
    """Flatten the plan into runs of slots, sorted by ascending length to match the order of the ranked pieces."""
    runs, sequence_id = [], 0
    for repeats, contents in layouts:
        offset = 0
        for length, copies in contents:
            runs.append((length, sequence_id, offset, copies, repeats * copies))
            offset += length * copies
        sequence_id += repeats
    length, sequence_id, offset, copies, n_slots = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return arrays.Columns(
        length=length,
        sequence=sequence_id,
        offset=offset,
        copies=copies,
        start=arrays.start_offsets(n_slots),
    )


def _assign_slots(
    groups: pa.Array,
    ranks: pa.Array,
    *,
    group_starts: np.ndarray,
    slots: arrays.Columns,
) -> tuple:
    global_rank = group_starts[groups.to_numpy()] + ranks.to_numpy()
    run = slots[np.searchsorted(slots.start, global_rank, side="right") - 1]
    repeat_idx, copy_idx = np.divmod(global_rank - run.start, run.copies)
    return run.sequence + repeat_idx, run.offset + copy_idx * run.length
