"""Round-trip tests for WARC archives. The pages and the third-party and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matinee.llm import queries, warc, warc_records
from matinee.llm.tables import SCHEMAS
from matinee.session import scoped_settings
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

NESTED_WARC_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\r\n\r\r\n\r\n\x00é\r\n"
PAGES = [
    (1, "http://a.example/x y\r\nForged: 1", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (None, "http://b.example", "<p>same</p>"),
    (2, "", None),
    (3, "http://c.example/é", ""),
    (4, "http://d.example/", NESTED_WARC_PAYLOAD),
    (5, "http://e.example/", "long " * 400_000),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def build_warc_record(kind, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"warc-record-id: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_bytes, original_of_empty", [(0, 3), (1, None)])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, min_bytes, original_of_empty
):
    monkeypatch.setattr(warc_records, "MAX_MEMBER_BYTES", 1_000_000)
    pages = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMAS["pages"]))
    warc.write_archives(pages, f"{tmp_path}/crawl", min_revisit_bytes=min_bytes)
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/crawl"))
    )
    page_id_cols = (
        warc.get_metadata_field(column, "page-id").cast("int")
        for column in ("metadata", "original.metadata")
    )
    actual = captures.select(
        *page_id_cols, "response.payload", "response.payload_digest", "response.intact"
    ).collect()
    original_ids = {1: 9, None: 9, 2: original_of_empty}
    expected = {
        (page_id, original_ids.get(page_id), (html or "").encode(), digest(html), True)
        for page_id, _, html in PAGES
    }
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert ("GET /x%20y%0D%0AForged:%201 HTTP/1.1",) in collect_sorted_rows(
        captures.select("request.http_line")
    )


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame(PAGES[:2], SCHEMAS["pages"]).coalesce(1),
        f"{tmp_path}/crawl",
    )
    (archive,) = (tmp_path / "crawl").glob("*.warc.gz")
    remaining, record_types = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header_bytes, _, block = decompressor.decompress(remaining).partition(
            b"\r\n\r\n"
        )
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (
            decompressor.eof
            and version == "WARC/1.1"
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        record_types.append(headers["WARC-Type"])
    assert record_types == [
        "request",
        "revisit",
        "metadata",
        "request",
        "response",
        "metadata",
    ]


def test_assembles_captures_from_links_in_either_direction_across_archives(
    spark, tmp_path
):
    link = "WARC-Concurrent-To: <{}>".format
    archives = {
        "a": [
            build_warc_record("warcinfo", "i"),
            build_warc_record("response", "a"),
            build_warc_record("response", "b", link("qb"), link("mb")),
        ],
        "b": [
            build_warc_record("request", "qa", link("a")),
            build_warc_record("request", "qb"),
            build_warc_record("request", "orphan", link("gone")),
        ],
        "c": [
            build_warc_record("metadata", "ma", link("qa")),
            build_warc_record("metadata", "both", link("a"), link("qa"), link("b")),
        ],
        "d": [
            build_warc_record("metadata", "mb"),
            build_warc_record("revisit", "r", "WARC-Refers-To: <gone>"),
        ],
    }
    for name, records in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(
        captures.select(
            "capture_id", "request.record_id", "metadata.record_id", "response.payload"
        )
    ) == [
        ("<a>", "<qa>", ["<both>", "<ma>"], b""),
        ("<b>", "<qb>", ["<both>", "<mb>"], b""),
        ("<r>", None, [], None),
    ]


def test_deduplicates_repeated_transaction_into_one_capture(spark, tmp_path):
    transaction = [
        build_warc_record("response", "a"),
        build_warc_record("request", "q", "WARC-Concurrent-To: <a>"),
    ]
    transaction.append(build_warc_record("metadata", "m", "WARC-Concurrent-To: <q>"))
    (tmp_path / "again.warc.gz").write_bytes(
        gzip.compress(b"".join(transaction) * 5_000)
    )
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(
        captures.select("request.record_id", "metadata.record_id")
    ) == [("<q>", ["<m>"])]


def test_corrupt_records_are_skipped_or_flagged(spark, tmp_path):
    parts = [
        b"noise\r\n\r\nWARC/1.0\r\nContent-Length: many\r\n\r\n",
        build_warc_record(
            "resource",
            "good",
            f"WARC-Payload-Digest: sha1:{digest('abc')}",
            block=b"abc",
        ),
        build_warc_record(
            "resource",
            "changed",
            f"WARC-Payload-Digest: sha1:{digest('abc')}",
            block=b"abd",
        ),
        build_warc_record("resource", "short", block=b"0123456789")[:-10],
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    records_df = warc.read_records(spark, str(tmp_path), compressed=False).select(
        "record_id", "payload", "intact"
    )
    assert collect_sorted_rows(records_df) == [
        ("<changed>", b"abd", False),
        ("<good>", b"abc", True),
        ("<short>", b"0123", False),
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([b"\r", b"\n", b"\r\n", b"a", b"WARC/1.0\r\n"])).map(
            b"".join
        ),
        max_size=4,
    ),
    st.sampled_from([warc_records.BLANK_LINE, warc_records.RECORD_START]),
)
def test_parses_blocks_containing_separators(blocks, separator):
    archive = b"".join(
        build_warc_record("resource", "a", block=block) for block in blocks
    )
    parts = archive.removesuffix(separator).split(separator)
    actual = [
        (record.payload, record.intact)
        for record in warc_records.parse(parts, separator)
    ]
    assert actual == [(block, True) for block in blocks]


@pytest.mark.parametrize("n_left", range(11))
def test_flags_record_truncated_at_any_payload_offset(n_left):
    archive = build_warc_record("resource", "a", block=b"0123456789")[: n_left - 14]
    (record,) = warc_records.parse(
        archive.split(warc_records.BLANK_LINE), warc_records.BLANK_LINE
    )
    assert (record.payload, record.intact) == (b"0123456789"[:n_left], n_left == 10)


def test_reads_uncompressed_archives_across_input_splits(spark, tmp_path):
    blocks = {
        f"{name}{size}": NESTED_WARC_PAYLOAD.encode() * size
        for name in "ab"
        for size in range(7)
    }
    for name in "ab":
        records = (
            build_warc_record("resource", record_id, block=block)
            for record_id, block in blocks.items()
            if record_id.startswith(name)
        )
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "41"}):
        actual = collect_sorted_rows(
            warc.read_records(spark, str(tmp_path), compressed=False).select(
                "record_id", "payload"
            )
        )
    assert actual == [(f"<{record_id}>", block) for record_id, block in blocks.items()]


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    blocks = [(f"{i:03}", generate_text(i, 1_000).encode()) for i in range(200)]
    archive = b"".join(
        gzip.compress(build_warc_record("resource", record_id, block=block))
        for record_id, block in blocks
    )
    (tmp_path / "half.warc.gz").write_bytes(archive[: len(archive) // 2 + 100])
    with pytest.raises(Exception, match="half.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()
    salvaged_df = warc.read_records(spark, str(tmp_path), salvage=True)
    actual = collect_sorted_rows(
        salvaged_df.filter("intact").select("record_id", "payload")
    )
    assert len(actual) >= 99 and actual == [
        (f"<{record_id}>", block) for record_id, block in blocks[: len(actual)]
    ]


def test_sample_pages_round_trip(spark, corpus):
    table = pq.read_table(f"{corpus}/pages.parquet").sort_by("page_id")
    pages = list(
        zip(table["page_id"].to_pylist(), table["html"].fill_null("").to_pylist())
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = []
    for page_id, html in pages:
        type_and_original_id = (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        expected.append(
            (page_id, len(html.encode()), digest(html), *type_and_original_id)
        )
    assert collect_sorted_rows(queries.warc_captures(spark, corpus)) == expected
