"""Jobs that estimate remaining useful life (RUL) with a heuristic or a trained model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.functions.chance import DEFAULT_SEED
from millwright.ml import remaining_life as learning
from millwright.ml.boosting import DEFAULT_BOOSTING, PREDICTION_COLUMN, BoostingSettings
from millwright.ml.registry import ModelRegistry
from millwright.operators import failures, remaining_life
from millwright.operators.remaining_life import LABEL_COLUMN
from millwright.plans.fleet import Fleet
from millwright.session import materialize
from millwright.sources.tables import TableFolder, register_view

MODEL_NAME, MODEL_VERSION = "RUL_PREDICTOR", "v1"


def _build_labelled_split(fleet: Fleet, seed: int) -> DataFrame:
    labelled_df = remaining_life.rul_training_set(fleet.profiles, seed)
    return remaining_life.split_train_test(labelled_df, seed=seed)


def _train_and_register(
    examples_df: DataFrame,
    registry: ModelRegistry,
    name: str,
    version: str,
    settings: BoostingSettings,
) -> DataFrame:
    """Train and register a model, and return its holdout predictions with the metrics as columns."""
    model = learning.train(examples_df, settings=settings)
    holdout_df = learning.predict(model, learning.holdout_rows(examples_df))
    metrics = learning.compute_holdout_metrics(holdout_df)
    if model is not None:
        registry.save(model, name, version, metrics)
    return holdout_df.selectExpr(
        "equipment_id", LABEL_COLUMN, PREDICTION_COLUMN
    ).withColumns(
        {metric: F.lit(value).cast("double") for metric, value in metrics.items()}
    )


def rul_features(
    spark: SparkSession, source: str, as_of: datetime | None = None
) -> DataFrame:
    """Build each asset's eleven features from its sensor peaks, age and failure history."""
    return remaining_life.rul_features(Fleet(spark, source, as_of).profiles)


def rul_predictions(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each asset's heuristic days-to-failure estimate and its risk band."""
    predictions_df = Fleet(spark, source, as_of).predictions
    return TableFolder(spark, destination).replace("rul_predictions", predictions_df)


def rul_training_set(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label the features with days to failure and register the SQL view ``rul_training_set``."""
    labelled_df = remaining_life.rul_training_set(
        Fleet(spark, source, as_of).profiles, seed
    )
    return register_view("rul_training_set", labelled_df)


def rul_train_test_split(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled assets deterministically into 80% training and 20% test sets."""
    examples_df = _build_labelled_split(Fleet(spark, source, as_of), seed)
    return examples_df.selectExpr("equipment_id", LABEL_COLUMN, "data_split")


def rul_model_training(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    name: str = MODEL_NAME,
    version: str = MODEL_VERSION,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train the boosted-tree model, evaluate it on the holdout set and register it."""
    examples_df = materialize(
        _build_labelled_split(Fleet(spark, source, as_of), settings.seed)
    )
    registry = ModelRegistry(TableFolder(spark, destination))
    return _train_and_register(examples_df, registry, name, version, settings)


def rul_model_scoring(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    as_of: datetime | None = None,
    name: str = MODEL_NAME,
    version: str = MODEL_VERSION,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score the whole fleet with a registered model and write the predictions.

    If ``destination`` has no model of that name and version yet, one is trained first.
    """
    fleet = Fleet(spark, source, as_of)
    target = TableFolder(spark, destination)
    registry = ModelRegistry(target)
    if registry.has(name, version):
        features_df = remaining_life.rul_features(fleet.profiles)
    else:
        features_df = materialize(_build_labelled_split(fleet, settings.seed))
        _train_and_register(features_df, registry, name, version, settings)
    model = registry.load(name, version) if registry.has(name, version) else None
    return target.replace(
        "rul_model_scores", learning.score_fleet(model, features_df, name, version)
    )


def rul_boosting_curve(
    spark: SparkSession,
    source: str,
    as_of: datetime | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train the model and return its training and holdout error after each boosting iteration."""
    examples_df = materialize(
        _build_labelled_split(Fleet(spark, source, as_of), settings.seed)
    )
    return learning.boosting_curve(
        learning.train(examples_df, settings=settings), examples_df
    )


def failure_interval_model(
    spark: SparkSession, source: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Train a model on the observed days between consecutive failures, and score every example."""
    fleet = Fleet(spark, source)
    intervals_df = failures.failure_intervals(fleet.failures, fleet.equipment)
    examples_df = materialize(
        remaining_life.split_train_test(intervals_df, seed=settings.seed)
    )
    model = learning.train(
        examples_df, failures.INTERVAL_FEATURES, "days_to_next", settings
    )
    return learning.predict(model, examples_df)
