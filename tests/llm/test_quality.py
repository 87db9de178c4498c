"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import numpy as np
import pytest

from matinee.llm import quality, queries
from matinee.llm.attention import GatedAttention
from matinee.llm.tables import read_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_folder

# Synthetic spam that is exactly one passage long.
SPAM_PASSAGE = " ".join(["BUY!!! $$$"] * 32)


def make_text_with_spam(seed: int, spam_index: int) -> str:
    return " ".join(
        SPAM_PASSAGE if index == spam_index else generate_text(seed * 10 + index, 64)
        for index in range(8)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_text_with_spam(n, n % 16)) for n in range(320)]
    labels = [(n, int(n % 16 >= 8)) for n in range(320)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id bigint, quality int")
    )
    return quality.fit_quality_model(
        with_conflicting_columns(create_documents_df(spark, rows + rows[:3])),
        labels,
        steps=300,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(features, sizes, labels, steps=0, seed=0)

    def compute_loss():
        return -np.log(abs(1 - labels - network.predict(features, sizes)[0])).mean()

    for name, gradient in network.gradients(features, sizes, labels).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_attention_is_highest_on_spam_passage(spark, model):
    rows = [
        (spam_index, make_text_with_spam(1_000 + spam_index, spam_index))
        for spam_index in range(9)
    ]
    *spam_rows, clean_row = quality.score_quality(
        create_documents_df(spark, rows), model
    ).collect()
    assert [(row.predicted, np.argmax(row.attention)) for row in spam_rows] == [
        (0, spam_index) for spam_index in range(8)
    ]
    assert clean_row.predicted == 1


def test_scores_and_filters_edge_case_rows(spark, model):
    rows = [*make_edge_case_documents(), (None, SPAM_PASSAGE), (None, SPAM_PASSAGE)]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    scored_rows = quality.score_quality(docs, model).collect()
    assert [(row.doc_id, row.text, row.label) for row in scored_rows] == [
        (*row, "label") for row in rows
    ]
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )
    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_model_fit_without_labels_accepts_all_documents(spark):
    docs = create_documents_df(spark, [(1, SPAM_PASSAGE), (2, None)])
    untrained_model = quality.fit_quality_model(
        docs, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert [
        row.score for row in quality.score_quality(docs, untrained_model).collect()
    ] == [1.0, 1.0]


def test_held_out_accuracy(spark):
    data_dir = get_sample_folder("sf0.01")
    scored = (
        queries.quality_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    recall_by_class = (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    )
    assert recall_by_class[1] > 0.97 and recall_by_class[0] > 0.8
