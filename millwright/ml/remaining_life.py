"""Train, evaluate and apply the boosted-tree model that predicts days to failure.

``examples`` holds the features, a label and the ``data_split`` column from ``split_train_test``.
It is read several times, so it should be persisted or materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, repeat

from pyspark.sql import DataFrame

from millwright.functions.remaining_life import risk_band, round_and_clamp_days
from millwright.functions.text import string_literal
from millwright.ml.boosting import (
    DEFAULT_BOOSTING,
    PREDICTION_COLUMN,
    BoostedModel,
    BoostingSettings,
    fit_boosted_trees,
)
from millwright.ml.metrics import regression_metrics
from millwright.operators.remaining_life import FEATURES, LABEL_COLUMN


def training_rows(examples: DataFrame) -> DataFrame:
    return examples.where("data_split = 'train'")


def holdout_rows(examples: DataFrame) -> DataFrame:
    return examples.where("data_split = 'test'")


def train(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL_COLUMN,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> BoostedModel | None:
    """Fit a model on the training split only. Return None if that split is empty."""
    return fit_boosted_trees(training_rows(examples), features, label, settings)


def predict(model: BoostedModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_days``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return df.limit(0).selectExpr(
            "*", f"CAST(NULL AS DOUBLE) AS {PREDICTION_COLUMN}"
        )
    return model.predict(df)


def compute_holdout_metrics(
    predictions: DataFrame, label: str = LABEL_COLUMN
) -> dict[str, float | None]:
    """Compute the MAE, RMSE and R-squared stored with a model, rounded for reporting."""
    metrics = regression_metrics(predictions, label, PREDICTION_COLUMN).selectExpr(
        "round(mae, 1) AS mae_days", "round(rmse, 1) AS rmse_days", "round(r2, 3) AS r2"
    )
    return metrics.first().asDict()


def boosting_curve(
    model: BoostedModel | None, examples: DataFrame, label: str = LABEL_COLUMN
) -> DataFrame:
    """Compute training and holdout RMSE per iteration, to show when more trees stop helping."""
    curve_rows = []
    if model is not None:
        holdout_df = holdout_rows(examples)
        train_rmse = model.rmse_after_each_tree(training_rows(examples), label)
        test_rmse = (
            repeat(None)
            if holdout_df.isEmpty()
            else model.rmse_after_each_tree(holdout_df, label)
        )
        curve_rows = list(zip(count(1), train_rmse, test_rmse))
    schema = "round_no INT, train_rmse DOUBLE, test_rmse DOUBLE"
    return examples.sparkSession.createDataFrame(curve_rows, schema)


def score_fleet(
    model: BoostedModel | None,
    features_df: DataFrame,
    model_name: str,
    model_version: str,
) -> DataFrame:
    """Predict each asset's days to failure and risk band, tagged with model name and version."""
    return predict(model, features_df).selectExpr(
        "equipment_id",
        f"{string_literal(model_name)} AS model_name",
        f"{string_literal(model_version)} AS model_version",
        f"{round_and_clamp_days(PREDICTION_COLUMN)} AS predicted_days_to_failure",
        f"{risk_band('predicted_days_to_failure')} AS failure_risk",
    )
