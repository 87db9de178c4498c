"""Find candidate duplicate passages and assign each to the reference shard it must be matched against.

The *anchor* of a word window is its minimum shingle hash. Identical windows have identical anchors,
so only spans whose anchor occurs in multiple documents can be duplicates. All spans of an anchor
share a bucket key, ``home``, derived from the anchor's first occurrence. A copied passage is
therefore routed intact to the shard that also contains the original.

This module only generates candidates. A ``reference`` passage is indexed in its bucket's suffix
automaton, and a ``probe`` passage is matched against that automaton. Every duplicate window is
contained in a probe whose bucket has an earlier occurrence of it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels import arrays
from matinee.llm.batches import map_batches, map_partition_rows
from matinee.llm.rolling import RollingHash, sliding_minimum
from matinee.llm.words import hash_words, split_words
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize_to_parquet

MAX_HOLDERS = 16
BLOCK_WORDS = 10_000

PLACE = ["doc_id", "text_hash", "offset"]
PLACE_COLUMNS = "doc_id bigint, text_hash bigint, offset int"
PASSAGE_COLUMNS = (
    f"{PLACE_COLUMNS}, text string, home bigint, reference boolean, probe boolean"
)
_ROLLING = RollingHash()


def find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return candidate passages from ``(doc_id, text_hash, text)`` rows, each with its word ``offset``.

    An anchor with more than ``MAX_HOLDERS`` spans would skew its bucket. These spans are deduplicated
    by exact match, and the first occurrence of each is re-anchored on full-window hashes. In both cases
    the first occurrence is the only reference needed, regardless of how many documents repeat it.
    """
    texts = texts.selectExpr("doc_id", "text_hash", "0 AS offset", "text")
    spans = _find_shared_anchor_spans(
        texts, window, shingle=max(window // 3, 1)
    ).withColumns(
        {
            "home": F.expr(f"if(holders <= {MAX_HOLDERS}, home, NULL)"),
            "reference": F.expr("doc_id < last_doc"),
        }
    )
    passages = _extract_passages(texts, spans)

    skewed = passages.filter("home IS NULL").selectExpr(
        *PLACE, "text", "unhex(md5(text)) AS digest"
    )
    doc_id_bounds = skewed.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    skewed = materialize_to_parquet(
        skew_safe_join(skewed, doc_id_bounds, "digest"), "crowded-passages"
    )
    exact_duplicates = skewed.filter("first_doc < last_doc").selectExpr(
        *PLACE,
        "text",
        "xxhash64(digest) AS home",
        "doc_id = first_doc AS reference",
        "doc_id > first_doc AS probe",
    )

    first_occurrences = skewed.filter("doc_id = first_doc").select(*PLACE, "text")
    spans = _find_shared_anchor_spans(
        first_occurrences, window, shingle=window
    ).withColumn("reference", ~F.col("probe"))
    return (
        passages.filter("home IS NOT NULL")
        .union(exact_duplicates)
        .union(_extract_passages(first_occurrences, spans))
    )


def _find_shared_anchor_spans(texts: DataFrame, window: int, shingle: int) -> DataFrame:
    """Return the ``(start, stop)`` word spans whose anchor occurs in more than one document."""
    compute_spans = partial(
        _compute_anchor_spans, window=window, shingle=shingle, block=BLOCK_WORDS
    )
    spans = materialize_to_parquet(
        map_batches(
            texts, compute_spans, f"{PLACE_COLUMNS}, start int, stop int, anchor bigint"
        ),
        "anchors",
    )
    anchor_stats = spans.groupBy("anchor").agg(
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
        F.expr(f"min(int((offset + start) div {BLOCK_WORDS})) AS block"),
        F.count("*").alias("holders"),
    )
    shared_anchors = anchor_stats.filter("first_doc < last_doc").withColumn(
        "home", F.xxhash64("first_doc", "block")
    )
    return skew_safe_join(spans, shared_anchors, "anchor", "inner").withColumn(
        "probe", F.expr("doc_id > first_doc")
    )


def _compute_anchor_spans(
    doc_ids,
    text_hashes,
    offsets,
    texts: pa.Array,
    *,
    window: int,
    shingle: int,
    block: int,
) -> tuple:
    """Return one row per run of windows with the same anchor. All windows of a run start in the same block."""
    words, n_words = split_words(texts)
    n_windows = np.maximum(n_words - window + 1, 0)
    hashes = _ROLLING.of_grams(hash_words(words, _ROLLING), shingle)
    anchors = sliding_minimum(hashes, window - shingle + 1)[
        arrays.concat_ranges(arrays.start_offsets(n_words), n_windows)
    ]
    row_ids = np.arange(len(texts)).repeat(n_windows)
    positions = arrays.concat_ranges(np.zeros_like(n_windows), n_windows)
    run_starts, run_lengths = arrays.find_runs(row_ids, positions // block, anchors)
    key_columns = (
        column.take(row_ids[run_starts]) for column in (doc_ids, text_hashes, offsets)
    )
    return (
        *key_columns,
        positions[run_starts],
        positions[run_starts] + run_lengths + window - 1,
        anchors[run_starts].view(np.int64),
    )


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract the text of each span, merging overlapping spans in the same bucket and block into one passage."""
    span_expr = (
        f"struct(home, start div {BLOCK_WORDS} AS block, start, stop, reference, probe)"
    )
    spans_by_text = spans.groupBy(*PLACE).agg(
        F.expr(f"sort_array(collect_set({span_expr})) AS stretches")
    )
    texts_with_spans = skew_safe_join(texts, spans_by_text, PLACE, "inner").select(
        *PLACE, "text", "stretches"
    )
    return materialize_to_parquet(
        map_partition_rows(
            texts_with_spans, _merge_spans_into_passages, PASSAGE_COLUMNS
        ),
        "passages",
    )


def _merge_spans_into_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text_hash, offset, text, spans in rows:
        words = text.encode().split()
        merged_spans = spans[:1]
        for span in spans[1:]:
            previous = merged_spans[-1]
            if (span["home"], span["block"]) == (
                previous["home"],
                previous["block"],
            ) and span["start"] < previous["stop"]:
                previous.update(
                    {
                        field: max(previous[field], span[field])
                        for field in ("stop", "reference", "probe")
                    }
                )
            else:
                merged_spans.append(span)
        for merged in merged_spans:
            passage = b" ".join(words[merged["start"] : merged["stop"]])
            yield doc_id, text_hash, offset + merged["start"], passage, merged[
                "home"
            ], merged["reference"], merged["probe"]
