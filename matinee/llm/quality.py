"""Document quality classifier that uses attention pooling over the passages of a document.

The model is trained on a bounded sample of labelled documents. Scoring covers every passage of every
document and runs map-side, without a shuffle. A document's score depends only on its text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.attention import GatedAttention
from matinee.llm.batches import to_list_array, batch_struct_udf, expand_struct
from matinee.llm.passage_features import extract_passage_features
from matinee.sources.scratch import materialize_to_parquet


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_passages: int = 100_000,
    steps: int = 1_500,
    seed: int = 0,
) -> GatedAttention | None:
    """Train a binary ``quality`` classifier on the labelled ``(doc_id, text)`` rows, or return None if there are none.

    Whole documents are sampled in order of a seeded hash of the id, up to ``max_documents`` documents
    and ``max_passages`` passages in total. Null ids and labels other than 0 or 1 are ignored. If an id
    has multiple labels they are averaged, and if it has multiple texts the minimum is used.
    """
    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    feature_bags = materialize_to_parquet(
        expand_struct(
            examples,
            batch_struct_udf(_build_feature_bags, "size bigint, bag binary", "text"),
        ).drop("text"),
        "examples",
    )

    bag_sizes = (
        feature_bags.where(F.col("size") <= max_passages)
        .select("doc_id", "size", sort_keys[0].alias("luck"))
        .toPandas()
    )
    bag_sizes = bag_sizes.sort_values(["luck", "doc_id"])
    if bag_sizes.empty:
        return None
    hash_cutoff = int(
        bag_sizes.luck[bag_sizes["size"].cumsum() <= max_passages].iloc[-1]
    )
    sample = (
        feature_bags.where(
            (F.col("size") <= max_passages) & (sort_keys[0] <= hash_cutoff)
        )
        .toArrow()
        .sort_by("doc_id")
    )
    n_passages = sample["size"].to_numpy()
    features = np.frombuffer(b"".join(sample["bag"].to_pylist()), np.float16).reshape(
        n_passages.sum(), -1
    )
    return GatedAttention.fit(
        features, n_passages, sample["label"].to_numpy(), steps, seed
    )


def score_quality(
    docs: DataFrame, model: GatedAttention | None, threshold: float = 0.7
) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1), ``attention`` (one weight per passage) and ``predicted``.

    ``predicted`` is 1 if the score is at least ``threshold``, otherwise 0. Identical texts get identical
    scores, and a null text is scored as an empty string. If ``model`` is None, every text scores 1.
    """
    scores = batch_struct_udf(
        lambda texts: _score_texts(texts, model),
        "score double, attention array<float>",
        "text",
        once=True,
    )
    return expand_struct(docs, scores).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: GatedAttention | None, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, leaving their columns unchanged."""
    return docs.where(
        batch_struct_udf(
            lambda texts: _score_texts(texts, model)[:1], "score double", "text"
        ).score
        >= threshold
    )


def _build_feature_bags(texts: pa.Array) -> tuple:
    features, n_passages = extract_passage_features(texts)
    return n_passages, [
        bag.tobytes()
        for bag in np.split(features.astype(np.float16), np.cumsum(n_passages)[:-1])
    ]


def _score_texts(texts: pa.Array, model: GatedAttention | None) -> tuple:
    features, n_passages = extract_passage_features(texts)
    scores, attention = (
        model.predict(features, n_passages)
        if model
        else (np.ones(len(n_passages)), 1 / n_passages.repeat(n_passages))
    )
    # Floating-point error in matrix products varies by batch, so round to keep scores deterministic.
    return scores.round(9), to_list_array(attention.astype(np.float32), n_passages)
