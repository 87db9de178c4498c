"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before any comparison. Distinct fingerprints are bucketed by subsets of
their bits, chosen so that no near-duplicate pair is missed (Manku, Jain and Das Sarma, 2007), and
compared within each bucket in bit-sliced form. Tasks emit spanning trees rather than all matching pairs.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.names import unique_column_name
from matinee.kernels import arrays, graph
from matinee.llm.batches import value_lengths, map_batches, batch_struct_udf
from matinee.llm.bit_planes import BITS, find_hamming_pairs
from matinee.llm.words import hash_shingles, split_words
from matinee.operators.components import connected_components
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize_to_parquet

SEGMENT_SIZE = 8_192
MAX_KEY_PARTS = 3


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the column ``text`` as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates and after ASCII lowercasing. A text with fewer than ``shingle_words`` words is treated
    as a single shingle. A null or blank text has fingerprint 0.
    """
    return batch_struct_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "bits bigint", text
    ).bits


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    lowest ``doc_id`` in the connected component. Null and blank texts are duplicates of each other.
    Duplicate rows are preserved. Rows with a null ``doc_id`` are connected as usual, but never
    determine the ``component_id``.
    """
    fingerprints = materialize_to_parquet(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "simhash",
    )
    components = _with_components(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        max_distance,
    )
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    groups = skew_safe_join(components, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, nulls last. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name("key", docs)
    keyed_docs = docs.withColumn(
        key_col, F.expr("concat_ws(':', doc_id, xxhash64(text))")
    )
    fingerprints = keyed_docs.select(
        "doc_id", key_col, fingerprint("text", shingle_words).alias("fingerprint")
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.expr(f"min(struct(doc_id IS NULL, doc_id, {key_col})) AS first")
    )
    canonical_keys = (
        _with_components(distinct_fingerprints, max_distance)
        .groupBy("component")
        .agg(F.min("first")[key_col].alias(key_col))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return ``(source, target)`` edges that yield the same components as all pairs within ``max_distance``.

    To mitigate skew, a bucket larger than ``SEGMENT_SIZE`` is hash-partitioned into segments. Each pair
    of segments is a separate tile, which spreads a large near-duplicate group across the cluster.
    """
    if not 0 <= max_distance <= BITS - MAX_KEY_PARTS:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - MAX_KEY_PARTS}, not {max_distance}"
        )
    masks = _lsh_key_masks(distinct_fingerprints.count(), max_distance)
    bucket_keys = ", ".join(
        f"xxhash64({table_id}, fingerprint & {mask}L)"
        for table_id, mask in enumerate(masks)
    )
    bucketed = distinct_fingerprints.selectExpr(
        "fingerprint", f"explode(array({bucket_keys})) AS bucket"
    )
    segment_counts = bucketed.groupBy("bucket").agg(
        F.expr(f"int(ceil(count(*) / {SEGMENT_SIZE})) AS n_segments")
    )
    skewed_buckets = materialize_to_parquet(
        segment_counts.filter("n_segments > 1"), "crowded-buckets"
    )
    bucketed = skew_safe_join(
        bucketed, skewed_buckets, "bucket", table_rows=skewed_buckets.count()
    ).fillna({"n_segments": 1})
    replicated = bucketed.selectExpr(
        "*",
        "pmod(hash(fingerprint), n_segments) AS own",
        "explode(sequence(0, n_segments - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    replicated = replicated.selectExpr(
        "fingerprint", "own > other AS visiting", tile_expr
    ).repartition("tile")
    tiles = replicated.groupBy("tile").agg(
        F.expr("collect_list(if(visiting, NULL, fingerprint)) AS residents"),
        F.expr("collect_list(if(visiting, fingerprint, NULL)) AS visitors"),
    )
    tiles = tiles.selectExpr(
        "concat(visitors, residents) AS members", "size(visitors) AS n_visitors"
    )
    find_edges = partial(_find_tile_edges, radius=max_distance)
    return map_batches(
        tiles.filter("size(members) > 1"), find_edges, "source bigint, target bigint"
    )


def _with_components(copies: DataFrame, max_distance: int) -> DataFrame:
    """Add a connected ``component`` label to a DataFrame with one row per ``fingerprint``."""
    copies = materialize_to_parquet(copies, "distinct-fingerprints")
    labels = connected_components(build_fingerprint_edges(copies, max_distance)).toDF(
        "fingerprint", "component"
    )
    return copies.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _lsh_key_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one mask.

    When split into ``radius + n`` parts, such fingerprints match exactly on at least ``n`` parts. A larger
    ``n`` gives more masks but smaller buckets, and does not change which pairs are found.
    """
    for n in range(1, MAX_KEY_PARTS + 1):
        if n_fingerprints >> BITS * n // (radius + n) <= SEGMENT_SIZE // 2:
            break
    boundaries = [BITS * part // (radius + n) for part in range(radius + n + 1)]
    part_masks = [2**hi - 2**lo for lo, hi in pairwise(boundaries)]
    return (
        np.array([sum(subset) for subset in combinations(part_masks, n)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> tuple:
    words, n_words = split_words(pc.ascii_lower(texts))
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    hashes = hash_shingles(
        words,
        arrays.concat_ranges(arrays.start_offsets(n_words), n_shingles),
        shingle_sizes.repeat(n_shingles),
    )
    non_empty = np.flatnonzero(n_shingles)
    starts = arrays.start_offsets(n_shingles)[non_empty]
    majority_thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat(hashes.view(np.int64) >> bit & 1, starts)
        fingerprints[non_empty] |= (bit_counts > majority_thresholds).astype(
            np.int64
        ) << bit
    return (fingerprints,)


def _find_tile_edges(members: pa.ListArray, n_visitors: pa.Array, radius: int) -> tuple:
    """Return spanning-tree edges over the near-duplicate fingerprints in each tile.

    The first ``n_visitors`` members form one segment and are compared with the remaining members.
    If ``n_visitors`` is 0, the tile has a single segment and all pairs within it are compared.
    """
    fingerprints = members.flatten().to_numpy()
    tile_sizes = value_lengths(members)
    n_visitors = n_visitors.to_numpy()
    indices = np.arange(len(fingerprints))
    tile_starts = arrays.start_offsets(tile_sizes)
    second_segment_starts = (tile_starts + n_visitors).repeat(tile_sizes)
    tile_ends = (tile_starts + tile_sizes).repeat(tile_sizes)
    candidate_starts = np.select(
        [n_visitors.repeat(tile_sizes) == 0, indices < second_segment_starts],
        [indices + 1, second_segment_starts],
        tile_ends,
    )
    roots = indices
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64), candidate_starts, tile_ends, radius
    ):
        if (needs_merge := roots[left] != roots[right]).any():
            old_roots, new_roots = next(
                graph.components(
                    arrays.Columns(
                        source=roots[left[needs_merge]],
                        target=roots[right[needs_merge]],
                    )
                )
            )
            root_mapping = indices.copy()
            root_mapping[old_roots] = new_roots
            roots = root_mapping[roots]
    is_non_root = roots != indices
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
