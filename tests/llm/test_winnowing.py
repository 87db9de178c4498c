"""Tests for winnowing's fingerprint selection and match detection guarantee."""

from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import winnowing
from matinee.llm.winnowing import Winnower
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_WINNOWER = Winnower(k=3, window=4)


@settings(deadline=None)
@given(st.text("aé😀", min_size=1, max_size=40))
def test_each_window_selects_its_rightmost_minimum(text):
    hashes = [
        int(SMALL_WINNOWER.gram_hashes(text[i : i + 3])[0])
        for i in range(max(len(text) - 2, 1))
    ]
    windows = (range(len(hashes))[i : i + 4] for i in range(max(len(hashes) - 3, 1)))
    positions = sorted(
        {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    )
    fingerprint = SMALL_WINNOWER.fingerprint(text)
    assert fingerprint.positions.tolist() == positions
    assert [value % 2**64 for value in fingerprint.hashes.tolist()] == [
        hashes[i] for i in positions
    ]


@settings(deadline=None)
@given(
    st.text(min_size=6, max_size=6),
    st.lists(st.text(max_size=9), min_size=4, max_size=4),
)
def test_detects_shared_substring_at_guarantee_threshold(shared, affixes):
    left, right = (
        SMALL_WINNOWER.fingerprint(prefix + shared + suffix)
        for prefix, suffix in (affixes[:2], affixes[2:])
    )
    assert set(left.hashes) & set(right.hashes)


def test_fingerprints_edge_case_rows(spark):
    rows = [*make_edge_case_documents(), (None, "one"), (None, "one")]
    actual = winnowing.with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [
        (row.doc_id, row.hashes, row.positions, row.position) for row in actual
    ] == [
        (
            doc_id,
            *(field.tolist() for field in Winnower().fingerprint(text)),
            "position",
        )
        for doc_id, text in rows
    ]
    assert [bool(row.hashes) for row in actual] == [bool(text) for _, text in rows]


def test_similarity_and_match_offsets(spark):
    shared = generate_text(1, 300)
    rows = [
        (shared, shared),
        (None, ""),
        (shared, None),
        (f"{shared} {generate_text(2, 300)}", f"é {generate_text(3, 300)} {shared}"),
    ]
    pairs = spark.createDataFrame(rows, "one string, other string")
    identical, both_empty, one_null, partial = winnowing.locate_matches(
        winnowing.compare_fingerprints(pairs, "one", ["other"]), "one", "other"
    ).collect()
    assert [row.likeness for row in (identical, both_empty, one_null)] == [
        [1.0],
        [1.0],
        [0.0],
    ]
    assert [
        len(set(row.digests)) for row in (identical, both_empty, one_null, partial)
    ] == [1, 1, 2, 2]
    assert 0.28 < partial.likeness[0] < 0.38 and len(partial.matches) > 100
    assert all(
        partial.one[left_offset:][:16] == partial.other[right_offset:][:16]
        for left_offset, right_offset in partial.matches
    )


def test_empty_table(spark):
    assert (
        winnowing.compare_fingerprints(
            winnowing.with_fingerprints(create_documents_df(spark, [])), "text", []
        ).collect()
        == []
    )
