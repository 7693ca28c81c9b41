"""Document quality classifier using gradient-boosted trees, with only text statistics as input."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.batches import with_columns_from_text
from millwright.llm.boosted_trees import BoostedTrees, TreeSettings, fit_trees
from millwright.llm.columns import select_id_and_text
from millwright.llm.ragged import RaggedArray
from millwright.llm.text_statistics import build_statistics_matrix
from millwright.session import materialize


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: TreeSettings = TreeSettings(),
) -> BoostedTrees:
    """Train a quality classifier on ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Features are
    computed on the executors, so the texts are never collected to the driver, which fits the trees.

    Labels that are null, neither 0 nor 1, or have no matching document are ignored. A document with
    conflicting labels gets a label of 0.5. With no valid labels, every text scores
    ``settings.prior``.
    """
    docs = select_id_and_text(docs)
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = materialize(
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(((F.min("quality") + F.max("quality")) / 2).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    # Downsample first so that the input to the final top-N task does not grow with the task count.
    sample_fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    downsampled_labels = valid_labels.where(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= sample_fraction
    )
    training_labels = downsampled_labels.orderBy(*sample_order).limit(max_examples)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        features = build_statistics_matrix(texts)
        return [
            RaggedArray.of_lengths(
                features.ravel(), np.full(len(features), features.shape[1])
            ).to_lists()
        ]

    labelled_docs = docs.join(F.broadcast(training_labels), "doc_id")
    featurized = with_columns_from_text(
        labelled_docs, "statistics ARRAY<FLOAT>", extract_features
    ).drop("text")
    # Documents may have duplicate ids, so apply the limit again after the join.
    examples = (
        featurized.distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    flat_features = examples["statistics"].combine_chunks().flatten().to_numpy()
    feature_matrix = flat_features.reshape(len(examples), -1 if len(examples) else 0)
    return fit_trees(feature_matrix, examples["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if score >= ``threshold``).

    Requires no shuffle. Every row is scored, identical texts get the same score, and null text is
    treated as an empty string. Empty input returns no rows.
    """
    scored = with_columns_from_text(
        docs,
        "score DOUBLE",
        lambda texts: [model.probabilities(build_statistics_matrix(texts))],
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
