"""Build packed training sequences from raw documents: filter, deduplicate in two passes, tokenize and pack.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the cluster's
shared storage, so losing an executor only reruns the current stage's unfinished tasks.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.llm import packing, quality, queries, simhash, substrings
from matinee.llm.bpe import BytePairTokenizer
from matinee.llm.tables import read_table, tokenizer_path
from matinee.sources.scratch import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier trained on ``sf_dir``.

    Null texts are scored as empty strings. If there are no labels, all documents are kept.
    """
    return quality.drop_low_quality(
        docs, queries.train_quality_classifier(spark, sf_dir), threshold=0.7
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and drop documents left with no words.

    In modified documents, ``n_chars`` is recomputed and invalid UTF-8 bytes become U+FFFD. Everything else,
    including null and empty texts, passes through unchanged.
    """
    deduped = substrings.remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("row")), min_words=50
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and packed position.

    A null or empty text produces only the EOS token.
    """
    tokenizer = BytePairTokenizer(tokenizer_path(queries.BPE_TOKENIZER_FILE))
    chunks = packing.tokenize_into_pieces(
        docs, tokenizer, queries.EOS_TOKEN_ID, queries.SEQUENCE_LENGTH
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialize_to_parquet(stage_fn(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    packing.assemble_sequences(run(spark, args.data_dir)).write.parquet(args.output)


if __name__ == "__main__":
    main()
