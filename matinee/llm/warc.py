"""Write pages as WARC files, read WARC records and assemble them into captures.

I/O goes through Spark's built-in file sink and source, so archives can be stored on any supported file
system, task retries leave no orphaned files, and archives of any size are streamed.
"""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import warc_records
from matinee.llm.batches import map_partition_rows
from matinee.llm.warc_records import BLANK_LINE, RECORD_COLUMNS, RECORD_START
from matinee.operators.skew import skew_safe_join
from matinee.sources import files
from matinee.sources.scratch import materialize_to_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")
PAYLOAD_FIELDS = ("payload", "payload_bytes", "payload_digest")


def write_archives(
    pages: DataFrame,
    path: str,
    date: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write every ``(page_id, url, html)`` row to ``.warc.gz`` files in the new directory ``path``.

    Each page produces a request, a response and a metadata record with its ``page-id``. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id gets the response, and
    the others get a revisit record that refers to it. Null html is an empty payload, a null id sorts lowest,
    and a missing URL becomes ``about:blank``. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    pages = pages.withColumn(
        "capture", F.md5(F.to_json(F.struct("page_id", "url", "digest", F.lit(stamp))))
    )
    by_digest = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    by_digest = by_digest.agg(
        F.expr("max(struct(page_id, capture)).capture AS original"),
        F.count("*").alias("n"),
    )
    originals = materialize_to_parquet(by_digest.filter("n > 1").drop("n"), "originals")
    captures = skew_safe_join(pages, originals, "digest", table_rows=originals.count())
    captures = captures.selectExpr(
        "page_id", "url", "payload", "capture", "nullif(original, capture)"
    )
    serialized = map_partition_rows(
        captures, partial(_serialize_captures, stamp=stamp), "value binary"
    )
    # The text sink writes raw bytes but appends a line separator, so use that to supply each row's final NUL byte.
    serialized.selectExpr("string(value)").write.text(
        path, compression="none", lineSep="\0"
    )
    files.change_suffixes(pages.sparkSession, path, ".txt", ".warc.gz")


def read_records(
    spark: SparkSession, path: str, compressed: bool = True, salvage: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one row per record, with ``archive`` and the ``Record`` fields.

    If ``compressed`` is false, plain ``.warc`` files are read instead. Spark splits those files, and a payload
    can look like a record, so a shuffle is needed to restore each file's order. A corrupt or truncated file,
    such as an incomplete download, fails the job. With ``salvage``, the records before the corruption are returned.
    """
    suffix, separator = (
        (".warc.gz", BLANK_LINE) if compressed else (".warc", RECORD_START)
    )
    reader = spark.read.options(pathGlobFilter=f"*{suffix}", ignoreCorruptFiles=salvage)
    parts = reader.text(path, lineSep=separator.decode()).selectExpr(
        "_metadata.file_path AS archive",
        "_metadata.file_block_start AS split",
        "binary(value) AS part",
    )
    if not compressed:
        parts = parts.withColumn("place", F.monotonically_increasing_id())
        parts = parts.repartition("archive").sortWithinPartitions(
            "archive", "split", "place"
        )
    parse_partition = partial(_parse_archives, separator=separator)
    return map_partition_rows(
        parts.select("archive", "part"),
        parse_partition,
        f"archive string, {RECORD_COLUMNS}",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``(capture_id, response, request, metadata)`` for each response, revisit or resource record.

    The structs contain all columns of ``records``, so drop ``payload`` first if it isn't needed. A request
    or metadata record belongs to a capture if either references the other in ``WARC-Concurrent-To``.
    Metadata can also be linked that way through the capture's request. Linked records may be in different archives.

    ``request`` is null if there is none, and the minimum if there are several. ``metadata`` is a sorted,
    deduplicated and possibly empty list. Records that belong to no capture are dropped. Responses with the
    same id are deduplicated into one capture, and a response without an id is keyed by a hash of the record.
    """
    records = materialize_to_parquet(records, "warc-records")
    record_structs = records.select(
        "record_id", "record_type", F.struct("*").alias("record")
    )
    responses = record_structs.filter(F.col("record_type").isin(*CAPTURE_TYPES))
    references = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    ).distinct()
    links = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, partner)"
    )

    def get_linked_records(record_type: str) -> DataFrame:
        candidates = record_structs.filter(F.col("record_type") == record_type)
        return skew_safe_join(candidates, links, "record_id", "inner").select(
            "record_id", "partner", "record"
        )

    requests = get_linked_records("request")
    metadata = get_linked_records("metadata")
    metadata_links = skew_safe_join(
        metadata,
        requests.selectExpr("record_id AS partner", "partner AS beyond").distinct(),
        "partner",
    )
    capture_records = (
        responses.selectExpr(
            "coalesce(record_id, md5(to_json(record))) AS capture_id", "record"
        )
        .union(requests.select("partner", "record"))
        .union(
            metadata_links.selectExpr(
                "explode(array_compact(array(partner, beyond)))", "record"
            )
        )
    )
    captures = capture_records.groupBy("capture_id").agg(
        F.expr(
            f"min(record) FILTER (WHERE record.record_type IN {CAPTURE_TYPES}) AS response"
        ),
        F.expr("min(record) FILTER (WHERE record.record_type = 'request') AS request"),
        F.expr(
            "sort_array(collect_set(record) FILTER (WHERE record.record_type = 'metadata')) AS metadata"
        ),
    )
    return captures.filter("response IS NOT NULL")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture that a revisit refers to, and copy its payload into the revisit's response.

    ``original`` is null for non-revisit captures. If the original is missing, the revisit's payload fields are null.
    """
    captures = materialize_to_parquet(captures.drop("original"), "captures")
    is_revisit = F.col("response.record_type") == "revisit"
    non_revisits = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit)
    referenced_ids = revisits.selectExpr("response.refers_to AS capture_id").distinct()
    originals = non_revisits.join(referenced_ids, "capture_id", "left_semi")
    originals = originals.select(
        F.col("capture_id").alias("refers_to"), F.struct("*").alias("original")
    )
    revisits = skew_safe_join(
        revisits.selectExpr("response.refers_to", "struct(*) AS revisit"),
        originals,
        "refers_to",
    )
    response = F.col("response")
    for name in PAYLOAD_FIELDS:
        if name in captures.schema["response"].dataType.names:
            response = response.withField(name, F.col("original.response")[name])
    revisits = revisits.select("revisit.*", "original").withColumn("response", response)
    return revisits.unionByName(non_revisits, allowMissingColumns=True)


def get_metadata_field(metadata_col: str, name: str) -> Column:
    """Return the first value of the WARC field ``name`` in a column of metadata records, or null if absent."""
    fields = F.flatten(F.col(metadata_col)["fields"])
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _serialize_captures(rows: Iterator[tuple], stamp: str) -> Iterator[tuple]:
    for page_id, url, payload, capture_hash, original_hash in rows:
        uri = quote(url or "about:blank", safe=string.punctuation)
        host, _, resource = uri.partition("://")[2].partition("/")
        request_block = f"GET /{resource} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        metadata_block = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
        response_headers = {
            "WARC-Payload-Digest": f"sha1:{warc_records.sha1_base32(payload)}"
        }
        if original_hash:
            refers_to = _make_record_id(original_hash, "response")
            response_headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": refers_to,
            }
        concurrent_headers = {
            "WARC-Concurrent-To": _make_record_id(capture_hash, "response")
        }
        gzip_members = []
        for kind, content_type, extra_headers, block in (
            (
                "request",
                "application/http; msgtype=request",
                concurrent_headers,
                request_block,
            ),
            (
                "response",
                "application/http; msgtype=response",
                response_headers,
                http_head.encode() + (b"" if original_hash else payload),
            ),
            ("metadata", "application/warc-fields", concurrent_headers, metadata_block),
        ):
            headers = {
                "WARC-Type": kind,
                "WARC-Record-ID": _make_record_id(capture_hash, kind),
                "WARC-Date": stamp,
            }
            headers |= {
                "WARC-Target-URI": uri,
                **extra_headers,
                "Content-Type": content_type,
            }
            gzip_members.append(warc_records.serialize(headers, block))
        yield (b"".join(gzip_members)[:-1],)


def _make_record_id(capture_hash: str, kind: str) -> str:
    return f"<{uuid.uuid3(uuid.UUID(capture_hash), kind).urn}>"


def _parse_archives(rows: Iterator[tuple], separator: bytes) -> Iterator[tuple]:
    for archive, parts in groupby(rows, itemgetter(0)):
        for record in warc_records.parse(map(itemgetter(1), parts), separator):
            yield archive, *record
