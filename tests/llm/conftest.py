"""Fixtures for the sample corpus with edge-case rows appended."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = EDGE_CASE_TEXTS * 2
    for name, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        edge_cases = pa.table(
            {id_col: range(2**40, 2**40 + len(texts)), text_col: texts}
        )
        table = pa.concat_tables(
            [pq.read_table(f"{sample}/{name}.parquet"), edge_cases],
            promote_options="default",
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str | None]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
