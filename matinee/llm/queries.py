"""Predefined corpus queries over a data directory. Each summarizes an operator's output with a flat schema."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import bpe, chat, packing, quality, simhash, substrings, warc
from matinee.llm.attention import GatedAttention
from matinee.llm.batches import map_partition_rows
from matinee.llm.nearest import VectorIndex
from matinee.llm.tables import read_table, tokenizer_path
from matinee.llm.token_counts import count_tokens
from matinee.sources.scratch import new_workspace_path

BPE_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def warc_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC and return each page's payload metadata and revisit target, if any."""
    archive_dir = new_workspace_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir).drop("payload")
    )
    return warc.resolve_revisits(captures).select(
        warc.get_metadata_field("metadata", "page-id").cast("bigint").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        warc.get_metadata_field("original.metadata", "page-id")
        .cast("bigint")
        .alias("refers_to"),
    )


WARC_CAPTURES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
hashed AS (SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (('0x' || substr(hex, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) % 32]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ words found in an earlier document and return word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=50
    ).fillna({"text": ""})
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER ahead) AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (SELECT *, place + 49 <= n AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated FROM runs),
marked AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = bpe.BytePairTokenizer(tokenizer_path(BPE_TOKENIZER_FILE))
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the sequence length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        SEQUENCE_LENGTH,
    )


def train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> GatedAttention | None:
    """Train the quality classifier on a data directory, holding out a quarter of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"),
        train_quality_classifier(spark, data_dir),
        0.7,
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    tokenizer = bpe.BytePairTokenizer(tokenizer_path(BPE_TOKENIZER_FILE))
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is a multiple of 100, at about 0.97 recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id % 100 = 0")
    return index.search(
        queries, k=10, factor=index.factor_for(queries, k=10, recall=0.97)
    )


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse ``formatted`` and return the size and SHA-256 of each conversation's turns and loss-masked text.

    Partial digests cannot be merged, so all parts of a split conversation stream through one task in order.
    """
    multipart_chats = (
        formatted.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    parsed = chat.parse_chats(
        formatted.filter("n_parts = 1").union(multipart_chats)
    ).selectExpr(
        "conv_id",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
        "loss_text",
        "length(text) AS n_chars",
    )
    digest_schema = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return map_partition_rows(parsed, _digest_parts, f"conv_id bigint, {digest_schema}")


def _digest_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, part_turns, transcript, loss_text, part_chars in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + part_turns
            loss_chars = loss_chars + len(loss_text)
            formatted_chars = formatted_chars + part_chars
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
