"""Gradient-boosted regression trees over named feature columns, trained with MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.chance import DEFAULT_SEED
from millwright.session import materialize

PREDICTION_COLUMN = "predicted_days"

# Replaces null features. It is below every real value, so a single split can isolate nulls.
_MISSING_SENTINEL = -1e19
# Rows per task. Every level of every tree is a Spark job, so tasks must be large enough to
# amortize their startup overhead.
_SMALL_TASK, _LARGE_TASK = 50_000, 5_000_000


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters of the ensemble. ``bins`` limits the candidate splits per feature."""

    trees: int = 200
    depth: int = 5
    learning_rate: float = 0.1
    bins: int = 64
    seed: int = DEFAULT_SEED


DEFAULT_BOOSTING = BoostingSettings()


def _feature_vector(features: Sequence[str]) -> Column:
    values = ", ".join(
        f"coalesce(double({name}), {_MISSING_SENTINEL})" for name in features
    )
    return array_to_vector(F.expr(f"array({values})"))


def _to_labeled_features(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return df.select(
        _feature_vector(features).alias("features"), F.expr(f"double({label}) label")
    )


@dataclass(frozen=True)
class BoostedModel:
    """A fitted ensemble and its ordered feature columns."""

    features: tuple[str, ...]
    ensemble: GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the raw prediction as ``predicted_days``, including for rows with null features."""
        vectorized_df = df.withColumn("features", _feature_vector(self.features))
        return self.ensemble.transform(vectorized_df).drop("features")

    def rmse_after_each_tree(self, df: DataFrame, label: str) -> list[float]:
        """Compute the RMSE after each boosting iteration in one pass. ``df`` must not be empty."""
        losses = self.ensemble.evaluateEachIteration(
            _to_labeled_features(df, self.features, label), "squared"
        )
        return [math.sqrt(loss) for loss in losses]


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> BoostedModel | None:
    """Fit boosted trees to ``label`` with squared loss. Return None if ``train_df`` is empty."""
    row_count = train_df.count()
    if row_count == 0:
        return None
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_cores, math.ceil(row_count / _SMALL_TASK)),
        math.ceil(row_count / _LARGE_TASK),
    )
    # Partition and sort by content hash so the model does not depend on input row order.
    row_hash = F.xxhash64(*train_df.columns)
    partitioned_df = train_df.repartition(
        num_partitions, row_hash
    ).sortWithinPartitions(row_hash, *features)
    estimator = GBTRegressor(
        predictionCol=PREDICTION_COLUMN,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        maxBins=settings.bins,
        seed=settings.seed,
        # Checkpoint often: each tree extends the lineage serialized with every later task.
        checkpointInterval=4,
    )
    ensemble = estimator.fit(
        materialize(_to_labeled_features(partitioned_df, features, label))
    )
    return BoostedModel(tuple(features), ensemble)
