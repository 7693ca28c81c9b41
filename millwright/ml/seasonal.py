"""Per-asset vibration model with a linear trend and daily seasonality.

Each series gets a ridge regression on time and on the sine and cosine of the hour of the day. The
normal equations are built with a regular aggregation and solved in closed form, so fitting stays in
the JVM. The ridge penalty shrinks trend and seasonality towards zero when a series has too few
hours, or too few distinct times of day, to separate them from noise; the prediction interval widens
accordingly.
"""

from __future__ import annotations

from datetime import datetime
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame

from millwright.functions.calendar import hours_between, timestamp_literal
from millwright.ml import anomalies
from millwright.operators.grouping import aggregate_by

MIN_TRAINING_POINTS = 6

_TERMS = ("days", "sine", "cosine")
_TERM_INDEXES = range(len(_TERMS))
_TERM_INDEX_PAIRS = tuple(combinations_with_replacement(_TERM_INDEXES, 2))


def _entry(matrix: str, row: int, column: int) -> str:
    """Return the column name for an entry of a symmetric 3 x 3 matrix. Indexes wrap around."""
    first, second = sorted((row % 3, column % 3))
    return f"{matrix}_{_TERMS[first]}_{_TERMS[second]}"


def _cofactor(i: int, j: int) -> str:
    diagonal = f"{_entry('gram', i + 1, j + 1)} * {_entry('gram', i + 2, j + 2)}"
    anti_diagonal = f"{_entry('gram', i + 1, j + 2)} * {_entry('gram', i + 2, j + 1)}"
    return f"({diagonal} - {anti_diagonal})"


def _with_regression_terms(points: DataFrame, cutoff: datetime) -> DataFrame:
    return points.selectExpr(
        "*",
        f"{hours_between(timestamp_literal(cutoff), 'ds')} / 24 AS days",
        "sin(2 * pi() * hour(ds) / 24) AS sine",
        "cos(2 * pi() * hour(ds) / 24) AS cosine",
    )


def _remove_outliers(points: DataFrame, max_deviations: float) -> DataFrame:
    """Drop points far from the series median so that faults are not learned as normal behavior.

    Each series has only one row per hour, which keeps the window partitions small.
    """
    series_window = "OVER (PARTITION BY series)"
    return (
        points.selectExpr(
            "*", f"abs(y - percentile(y, 0.5) {series_window}) AS deviation"
        )
        .selectExpr("*", f"percentile(deviation, 0.75) {series_window} AS usual")
        .where(
            f"deviation <= {max_deviations}D * greatest(usual, {anomalies.MIN_SIGMA}D)"
        )
    )


def fit_seasonal_models(
    series: DataFrame,
    cutoff: datetime,
    ridge_penalty: float = 1.0,
    max_deviations: float = 6.0,
) -> DataFrame:
    """Fit a model per series with at least ``MIN_TRAINING_POINTS`` usable hours before ``cutoff``."""
    points = _remove_outliers(anomalies.points_before(series, cutoff), max_deviations)
    stats_df = aggregate_by(
        _with_regression_terms(points, cutoff),
        ["series"],
        "count(*) AS train_points",
        "avg(y) AS level",
        "regr_syy(y, y) AS variation",
        *(f"avg({term}) AS mean_{term}" for term in _TERMS),
        *(f"regr_sxy(y, {term}) AS pull_{term}" for term in _TERMS),
        *(
            f"regr_sxy({_TERMS[i]}, {_TERMS[j]}) + {ridge_penalty * (i == j)}D AS {_entry('gram', i, j)}"
            for i, j in _TERM_INDEX_PAIRS
        ),
    ).where(f"train_points >= {MIN_TRAINING_POINTS}")
    determinant = " + ".join(
        f"{_entry('gram', 0, j)} * {_cofactor(0, j)}" for j in _TERM_INDEXES
    )
    inverse_gram_df = stats_df.selectExpr(
        "*",
        *(
            f"{_cofactor(i, j)} / ({determinant}) AS {_entry('doubt', i, j)}"
            for i, j in _TERM_INDEX_PAIRS
        ),
    )
    weights = (
        " + ".join(f"{_entry('doubt', i, j)} * pull_{_TERMS[j]}" for j in _TERM_INDEXES)
        + f" AS weight_{_TERMS[i]}"
        for i in _TERM_INDEXES
    )
    explained_sum_squares = " + ".join(
        f"weight_{term} * pull_{term}" for term in _TERMS
    )
    return inverse_gram_df.selectExpr(
        "series",
        "train_points",
        "level",
        *weights,
        f"""sqrt(greatest((variation - ({explained_sum_squares})) / (train_points - 1),
                          pow({anomalies.MIN_SIGMA}, 2))) AS sigma""",
        *(f"mean_{term}" for term in _TERMS),
        *(_entry("doubt", i, j) for i, j in _TERM_INDEX_PAIRS),
    )


def detect_seasonal_anomalies(
    series: DataFrame,
    models: DataFrame,
    cutoff: datetime,
    z_score: float = anomalies.INTERVAL_Z_SCORE,
) -> DataFrame:
    """Add a forecast, prediction interval and anomaly flag to the hours at or after ``cutoff``.

    ``cutoff`` must be the one used to fit the models. The interval accounts for residual noise,
    uncertainty in the fitted weights and, through Student's t, uncertainty in the noise estimate.
    The output also includes the model's trend and daily amplitude.
    """
    centered_terms = [f"({term} - mean_{term})" for term in _TERMS]
    forecast = " + ".join(
        f"weight_{term} * {centered}" for term, centered in zip(_TERMS, centered_terms)
    )
    leverage = " + ".join(
        f"{_entry('doubt', i, j)} * {centered_terms[i]} * {centered_terms[j]}"
        for i, j in product(_TERM_INDEXES, _TERM_INDEXES)
    )
    points = _with_regression_terms(anomalies.points_from(series, cutoff), cutoff)
    scored_df = points.join(models, "series", "left").selectExpr(
        "*",
        "weight_days AS trend_per_day",
        "hypot(weight_sine, weight_cosine) AS daily_amplitude",
        f"""{_student_t_quantile(z_score, '(train_points - 1)')} * sigma
            * sqrt(1 + 1 / train_points + {leverage}) AS margin""",
    )
    output_columns = [
        *series.columns,
        "train_points",
        "trend_per_day",
        "daily_amplitude",
    ]
    return anomalies.with_anomaly_flag(
        scored_df, output_columns, f"level + {forecast}", "margin"
    )


def _student_t_quantile(z: float, degrees_of_freedom: str) -> str:
    """Build SQL for the t quantile matching normal quantile ``z`` (Cornish-Fisher expansion)."""
    coefficients = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    )
    terms = (
        f"{coef}D / pow({degrees_of_freedom}, {n})"
        for n, coef in enumerate(coefficients, start=1)
    )
    return f"({z}D + {' + '.join(terms)})"
