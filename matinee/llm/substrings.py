"""Exact substring deduplication with suffix automata: remove long passages found in an earlier document.

Reference passages are grouped into shards, with one automaton per shard. Documents are streamed through
the automata to compute matching statistics, and maximal matches that meet the length threshold are
removed. The ``passages`` module assigns each candidate passage to a bucket (the ``home`` column), which
determines its shard, so documents need not be matched against every shard.

The most heavily probed automata are broadcast, up to ``BROADCAST_BYTES`` of reference text, and their
probes are matched map-side. Reference text grows with the corpus while the broadcast must stay bounded,
so the remaining shards are shuffled to only the tasks that process their probes.
"""

import pickle
from collections import namedtuple
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name
from matinee.llm.batches import map_partition_rows, batch_struct_udf, expand_struct
from matinee.llm.passages import find_candidate_passages
from matinee.llm.suffix_automaton import SuffixAutomaton
from matinee.llm.words import WHITESPACE, split_words, word_start_offsets
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize_to_parquet

SHARD_BYTES = 250_000
BROADCAST_BYTES = 1_000_000
BROADCAST_HOMES = 1_000
PROBE_BYTES_PER_COPY = 4_000_000

SPAN_COLUMNS = "doc_id bigint, text_hash bigint, start int, stop int"
RESULT_FIELDS = "text string, n_words bigint, n_removed bigint, removed array<struct<start int, stop int>>"

Passage = namedtuple(
    "Passage", "doc_id text_hash offset text home reference probe copy", defaults=[0]
)


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from each ``(doc_id, text)`` row the spans of at least ``min_words`` words that occur in a lower ``doc_id``.

    Spans are matched word by word against the original input, ignoring whitespace differences. The
    remaining text keeps its whitespace. ``n_words`` and ``n_removed`` count the input and removed words,
    and ``removed`` lists the removed word ranges. Existing columns with these names are replaced, and
    all other columns pass through.

    A null text stays null and has zero words. Duplicates within a document, or between rows with the
    same id, are not removed. Rows with a null id keep their text and are never used as references.
    """
    key_col = unique_column_name("key", docs)
    spans_col = unique_column_name("cuts", docs)
    spans = find_repeated_spans(docs, min_words).groupBy(
        F.struct("doc_id", "text_hash").alias(key_col)
    )
    spans = spans.agg(
        F.expr(f"sort_array(collect_set(struct(start, stop))) AS {spans_col}")
    )
    keyed_docs = docs.withColumn(
        key_col, F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")
    )
    result = batch_struct_udf(
        _remove_spans_batch, RESULT_FIELDS, "text", spans_col, once=True
    )
    return expand_struct(skew_safe_join(keyed_docs, spans, key_col), result).drop(
        key_col, spans_col
    )


def find_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the word ranges to remove as ``(doc_id, text_hash, start, stop)`` rows. Ranges may overlap."""
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}")
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id)", "xxhash64(text) AS text_hash", "text"
    )
    passages = find_candidate_passages(texts, min_words)
    bucket_sizes = passages.groupBy("home").agg(
        F.expr("sum(if(reference, octet_length(text), 0)) AS reference_bytes"),
        F.expr("sum(if(probe, octet_length(text), 0)) AS probe_bytes"),
    )
    bucket_sizes = materialize_to_parquet(bucket_sizes, "shard-loads")
    hot_bucket_predicate = _hot_buckets_sql(bucket_sizes)
    return _match_by_broadcast(passages.filter(hot_bucket_predicate), min_words).union(
        _match_by_shuffle(
            passages.filter(f"NOT {hot_bucket_predicate}"), bucket_sizes, min_words
        )
    )


def _hot_buckets_sql(bucket_sizes: DataFrame) -> str:
    """Return a SQL predicate for the most heavily probed buckets whose references fit within the broadcast limit."""
    eligible_buckets = bucket_sizes.filter(f"reference_bytes <= {SHARD_BYTES}")
    top_buckets = (
        eligible_buckets.orderBy(F.desc("probe_bytes"), "home")
        .limit(BROADCAST_HOMES)
        .collect()
    )
    cumulative_bytes = accumulate(row.reference_bytes for row in top_buckets)
    bucket_literals = [
        f"{row.home}L"
        for row, total in zip(top_buckets, cumulative_bytes)
        if total <= BROADCAST_BYTES
    ]
    return f"home IN ({', '.join(bucket_literals)})" if bucket_literals else "false"


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_automata(rows):
        for shard in _iter_shards(rows):
            yield (
                pickle.dumps(
                    (
                        {passage.home for passage in shard},
                        tuple(_build_automaton(shard)),
                    )
                ),
            )

    references = (
        passages.filter("reference").repartition("home").sortWithinPartitions("home")
    )
    serialized_shards = [
        bytes(row.shard)
        for row in map_partition_rows(
            references, build_automata, "shard binary"
        ).collect()
    ]
    broadcast_shards = passages.sparkSession.sparkContext.broadcast(serialized_shards)

    def match_probes(rows):
        automata = {}
        for passage in (Passage(*row) for row in rows):
            if not automata:
                for buckets, tables in map(pickle.loads, broadcast_shards.value):
                    automata |= dict.fromkeys(buckets, SuffixAutomaton(*tables))
            yield from _find_matching_spans(automata[passage.home], passage, min_words)

    return map_partition_rows(passages.filter("probe"), match_probes, SPAN_COLUMNS)


def _match_by_shuffle(
    passages: DataFrame, bucket_sizes: DataFrame, min_words: int
) -> DataFrame:
    """Match probes after shuffling by bucket. Skewed buckets are salted, with references replicated to every salt."""
    skewed_buckets = bucket_sizes.selectExpr(
        "home", f"ceil(probe_bytes / {PROBE_BYTES_PER_COPY}) AS copies"
    ).filter("copies > 1")
    salted = skew_safe_join(
        passages, skewed_buckets, "home", table_rows=skewed_buckets.count()
    ).fillna({"copies": 1})
    salt_expr = "pmod(xxhash64(doc_id, offset), copies)"
    salted = salted.selectExpr(
        "*",
        f"explode(if(reference, sequence(0L, copies - 1), array({salt_expr}))) AS copy",
    )
    salted = salted.withColumn("probe", F.expr(f"probe AND copy = {salt_expr}")).select(
        *Passage._fields
    )

    def match_probes(rows):
        for shard in _iter_shards(rows):
            automaton = _build_automaton(shard)
            for passage in shard:
                if passage.probe:
                    yield from _find_matching_spans(automaton, passage, min_words)

    return map_partition_rows(
        salted.repartition("home", "copy").sortWithinPartitions("home", "copy"),
        match_probes,
        SPAN_COLUMNS,
    )


def _iter_shards(rows: Iterator[tuple]) -> Iterator[set[Passage]]:
    """Batch whole buckets into shards of about ``SHARD_BYTES``. Each bucket's rows must be contiguous."""
    shard, shard_size = set(), 0
    for _, bucket in groupby(
        (Passage(*row) for row in rows), attrgetter("home", "copy")
    ):
        distinct_passages = set(bucket)
        shard |= distinct_passages
        shard_size += sum(len(passage.text) for passage in distinct_passages)
        if shard_size >= SHARD_BYTES:
            yield shard
            shard, shard_size = set(), 0
    if shard:
        yield shard


def _build_automaton(shard: Iterable[Passage]) -> SuffixAutomaton:
    min_doc_id_by_text = {}
    for passage in sorted(shard):
        if passage.reference:
            min_doc_id_by_text.setdefault(passage.text, passage.doc_id)
    return SuffixAutomaton.of(
        (doc_id, text.encode().split()) for text, doc_id in min_doc_id_by_text.items()
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, probe: Passage, min_words: int
) -> Iterator[tuple]:
    for start, stop in automaton.maximal_matches(
        probe.text.encode().split(), probe.doc_id, min_words
    ):
        yield probe.doc_id, probe.text_hash, probe.offset + start, probe.offset + stop


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> tuple:
    merged_spans = [_merge_spans(doc_spans or []) for doc_spans in spans.to_pylist()]
    deduplicated_texts = [
        _remove_word_ranges(text, ranges) if ranges else text
        for text, ranges in zip(texts.to_pylist(), merged_spans)
    ]
    return (
        deduplicated_texts,
        split_words(texts)[1],
        [sum(stop - start for start, stop in ranges) for ranges in merged_spans],
        merged_spans,
    )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, stop in map(dict.values, spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def _remove_word_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove each word range and its trailing whitespace. A range that ends the text also loses its leading whitespace."""
    data = text.encode()
    word_offsets = [*word_start_offsets(data), len(data)]
    boundaries = [
        0,
        *(word_offsets[word_idx] for word_range in ranges for word_idx in word_range),
        len(data),
    ]
    remaining = b"".join(
        data[lo:hi] for lo, hi in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        remaining.rstrip(WHITESPACE) if boundaries[-2] == len(data) else remaining
    ).decode()
