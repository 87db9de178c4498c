"""Tests for each corpus pipeline stage, and for all built-in corpus queries on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from matinee.llm import queries
from matinee.llm.tables import SCHEMAS, read_table
from matinee.sources.scratch import materialize_to_parquet
from tests.llm.corpora import make_edge_case_documents, with_conflicting_columns
from tests.support import get_sample_folder


def test_each_stage_removes_expected_content(spark):
    data_dir = get_sample_folder("sf0.01")
    high_quality_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    docs_by_lang = (
        read_table(spark, data_dir, "documents")
        .join(high_quality_labels, "doc_id")
        .where("n_chars > 5000")
        .groupBy("lang")
    )
    first, second, third = [
        row[1] for row in sorted(docs_by_lang.agg({"text": "min"}).collect())
    ][:3]
    excerpt = " ".join(first.split()[100:180])
    # Synthetic spam, a near-duplicate, a document with a long repeated excerpt, and the excerpt alone.
    injected_texts = [
        " ".join(f"{word}$$$" for word in third.split()),
        f"{first} x",
        f"{second}\n{excerpt}",
        excerpt,
    ]
    rows = [
        *enumerate([first, *injected_texts, third], 100),
        (100, first),
        (None, first),
        *make_edge_case_documents(),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, len(row[1] or "")) for row in rows], SCHEMAS["documents"]
    )
    docs = with_conflicting_columns(docs)
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_to_parquet(stage_fn(spark, docs, data_dir), name)
        stage_outputs.append(
            docs.where("doc_id BETWEEN 100 AND 200").orderBy("doc_id").collect()
        )
    assert [[row.doc_id for row in output] for output in stage_outputs[:3]] == [
        [100, 100, 102, 103, 104, 105],
        [100, 103, 104, 105],
        [100, 103, 105],
    ]
    assert [(row.text, row.n_chars) for row in stage_outputs[2]] == [
        (text, len(text)) for text in (first, second, third)
    ]
    assert {row.doc_id for row in stage_outputs[3]} == {100, 103, 105}


def test_sample_documents_are_packed_into_full_sequences(spark, sample, tmp_path):
    corpus_pipeline.main([sample, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").toPandas()
    sequence_lengths = sequences.ids.map(len) // 4
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= sequence_lengths.sum() // 4096 + 2
    )
    assert (
        0.6
        < sequences.doc_ids.explode().nunique()
        / read_table(spark, sample, "documents").count()
        < 0.95
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    all_queries = [
        corpus_pipeline.run,
        queries.simhash_groups,
        queries.warc_captures,
        queries.substring_dedup,
        queries.bpe_round_trip,
        queries.token_counts,
        queries.quality_scores,
        queries.packed_pieces,
        queries.nearest_vectors,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), all_queries)
        )
