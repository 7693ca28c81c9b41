from __future__ import annotations

import math
from datetime import datetime, timedelta
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest

from millwright.ml import anomalies, seasonal
from millwright.ml.boosting import BoostingSettings, fit_boosted_trees
from millwright.ml.registry import ModelRegistry
from millwright.operators.remaining_life import FEATURES
from millwright.plans import anomalies as anomaly_jobs
from millwright.plans import remaining_life as jobs
from millwright.session import run_together
from millwright.sources.tables import TableFolder
from tests.support import (
    assert_same_rows,
    dataset_path,
    read_raw_tables,
    rows_by_key,
    records,
)

CUTOFF = datetime(2024, 1, 28)
# Enough trees to exercise the pipeline; accuracy is tested with the default settings.
SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=6)


def make_hourly_df(spark, **series: dict[int, float]):
    rows = [
        (name, CUTOFF + timedelta(hours=hour), float(y))
        for name, points in series.items()
        for hour, y in points.items()
    ]
    return spark.createDataFrame(rows, "series STRING, ds TIMESTAMP_NTZ, y DOUBLE")


def make_daily_cycle(hours, seed: int = 0) -> dict[int, float]:
    rng = np.random.default_rng(seed)
    return {
        h: 3 + 0.002 * h + math.sin(h * math.pi / 12) + rng.normal(0, 0.05)
        for h in hours
    }


def run_seasonal_detection(series_df):
    models_df = seasonal.fit_seasonal_models(series_df, CUTOFF)
    return seasonal.detect_seasonal_anomalies(series_df, models_df, CUTOFF)


def test_seasonal_model_detects_time_of_day_anomaly_missed_by_trend_model(spark):
    points = make_daily_cycle(range(-240, 48))
    points[-100] = 999.99
    points[18] = points[6]
    series_df = make_hourly_df(spark, fan=points)
    anomaly_ts = CUTOFF + timedelta(hours=18)
    results = rows_by_key(run_seasonal_detection(series_df), "ds")
    assert results[anomaly_ts]["is_anomaly"]
    assert sum(row["is_anomaly"] for row in results.values()) <= 3
    assert results[anomaly_ts]["daily_amplitude"] == pytest.approx(1, abs=0.03)
    assert results[anomaly_ts]["trend_per_day"] == pytest.approx(0.048, abs=0.005)

    trend_results_df = anomalies.detect_anomalies(
        series_df, anomalies.fit_trend_models(series_df, CUTOFF), CUTOFF
    )
    assert not rows_by_key(trend_results_df, "ds")[anomaly_ts]["is_anomaly"]


def test_closed_form_weights_match_ridge_regression(spark):
    points = make_daily_cycle([-90, -71, -70, -44, -30, -29, -13, -5, -2])
    hours = np.array(list(points))
    y = np.array(list(points.values()))
    x = np.column_stack(
        [hours / 24, np.sin(hours * np.pi / 12), np.cos(hours * np.pi / 12)]
    )
    x -= x.mean(axis=0)
    weights = np.linalg.solve(x.T @ x + np.eye(3), x.T @ y)
    model = seasonal.fit_seasonal_models(
        make_hourly_df(spark, fan=points), CUTOFF
    ).first()
    assert [model.weight_days, model.weight_sine, model.weight_cosine] == pytest.approx(
        weights
    )


def test_prediction_intervals_have_about_99_percent_coverage_on_sparse_series(spark):
    rng = np.random.default_rng(1)

    def make_sparse_series() -> dict[int, float]:
        hours = [
            *rng.choice(np.arange(-264, 0), 14, replace=False).tolist(),
            *range(0, 72, 6),
        ]
        return {
            h: 3 + 0.1 * math.sin(h * math.pi / 12) + rng.normal(0, 0.1) for h in hours
        }

    results = records(
        run_seasonal_detection(
            make_hourly_df(spark, **{f"s{n}": make_sparse_series() for n in range(500)})
        )
    )
    assert 0.002 < np.mean([row["is_anomaly"] for row in results]) < 0.02


def test_short_and_constant_series_are_not_dropped(spark):
    constant_points = {hour: 2.5 for hour in range(-240, 1, 24)}
    results = rows_by_key(
        run_seasonal_detection(
            make_hourly_df(spark, new={-1: 2, 0: 9}, stuck=constant_points)
        ),
        "series",
    )
    assert results["new"]["is_anomaly"] is None
    assert results["stuck"]["is_anomaly"] is False


def test_seasonal_model_beats_linear_trend_on_held_out_hours(spark, medium):
    def median_absolute_error(job) -> float:
        return job(spark, medium).selectExpr("median(abs(y - forecast))").first()[0]

    trend_error = median_absolute_error(anomaly_jobs.vibration_anomaly_detect)
    assert median_absolute_error(anomaly_jobs.seasonal_anomaly_model) < trend_error


def test_label_noise_is_bounded_and_about_20_percent_is_held_out(spark, medium):
    labelled_rows = rows_by_key(jobs.rul_training_set(spark, medium), "equipment_id")
    split_rows = rows_by_key(jobs.rul_train_test_split(spark, medium), "equipment_id")
    assert split_rows.keys() == labelled_rows.keys()
    for equipment_id, row in labelled_rows.items():
        low, high = np.clip([row["label_base"] - 30, row["label_base"] + 30], 5, 365)
        assert (
            low
            <= row["days_to_failure"]
            == split_rows[equipment_id]["days_to_failure"]
            <= high
        )
    test_count = sum(row["data_split"] == "test" for row in split_rows.values())
    assert abs(test_count - 0.2 * len(split_rows)) <= 1 + 1.6 * math.sqrt(
        len(split_rows)
    )


@pytest.fixture(scope="module")
def full_size(spark, medium) -> SimpleNamespace:
    """Train both models with default settings, concurrently since each takes about a minute."""
    target = TableFolder(spark)
    test_pdf, intervals_pdf = run_together(
        spark,
        [
            lambda: jobs.rul_model_training(spark, medium, target.folder).toPandas(),
            lambda: jobs.failure_interval_model(
                spark, dataset_path("sf0.1")
            ).toPandas(),
        ],
    )
    return SimpleNamespace(target=target, tested=test_pdf, intervals=intervals_pdf)


def test_registered_model_is_accurate_and_reproduces_predictions_after_reload(
    spark, medium, full_size
):
    target = full_size.target
    test_pdf = full_size.tested
    errors = test_pdf.days_to_failure - test_pdf.predicted_days
    metrics = {
        "mae_days": round(errors.abs().mean(), 1),
        "rmse_days": round(math.sqrt((errors**2).mean()), 1),
        "r2": round(1 - (errors**2).mean() / test_pdf.days_to_failure.var(ddof=0), 3),
    }
    assert metrics["r2"] >= 0.5
    assert test_pdf[list(metrics)].drop_duplicates().to_dict("records") == [metrics]
    model_card = ModelRegistry(target).card("RUL_PREDICTOR", "v1").first()
    assert (model_card.features, model_card.metrics) == (list(FEATURES), metrics)

    scored_rows = rows_by_key(
        jobs.rul_model_scoring(spark, medium, target.folder), "equipment_id"
    )
    predictions = {
        equipment_id: row["predicted_days_to_failure"]
        for equipment_id, row in scored_rows.items()
    }
    for equipment_id, raw_prediction in zip(
        test_pdf.equipment_id, test_pdf.predicted_days
    ):
        assert predictions[equipment_id] == math.floor(
            np.clip(raw_prediction, 5, 365) + 0.5
        )
    labelled_rows = records(jobs.rul_training_set(spark, medium))
    base_labels = {
        row["equipment_id"]: np.clip(row["label_base"], 5, 365) for row in labelled_rows
    }
    residuals = [
        predictions.pop(equipment_id) - base
        for equipment_id, base in base_labels.items()
    ]
    assert not predictions and np.abs(residuals).mean() <= 30


def test_scoring_trains_missing_model_and_keeps_rows_with_null_features(
    spark, awkward, target
):
    with pytest.raises(LookupError):
        ModelRegistry(target).load("RUL_PREDICTOR", "v1")
    scored_rows = records(
        jobs.rul_model_scoring(
            spark, awkward, target.folder, settings=SMALL_BOOSTING_SETTINGS
        )
    )
    assert len(scored_rows) == jobs.rul_features(spark, awkward).count()
    assert all(5 <= row["predicted_days_to_failure"] <= 365 for row in scored_rows)


def test_boosting_curve_decreases_and_final_rmse_matches_trained_model(spark, medium):
    curve_pdf = jobs.rul_boosting_curve(
        spark, medium, settings=SMALL_BOOSTING_SETTINGS
    ).toPandas()
    assert list(curve_pdf.round_no) == list(range(1, SMALL_BOOSTING_SETTINGS.trees + 1))
    assert curve_pdf.train_rmse.is_monotonic_decreasing
    test_pdf = jobs.rul_model_training(
        spark, medium, settings=SMALL_BOOSTING_SETTINGS
    ).toPandas()
    squared_errors = (test_pdf.days_to_failure - test_pdf.predicted_days) ** 2
    assert curve_pdf.test_rmse.iloc[-1] == pytest.approx(
        math.sqrt(squared_errors.mean())
    )


def test_rmse_after_200_trees_is_below_label_stddev(spark, medium):
    curve_pdf = (
        jobs.rul_boosting_curve(spark, medium).toPandas().sort_values("round_no")
    )
    assert list(curve_pdf.round_no) == list(range(1, 201))
    assert curve_pdf.train_rmse.diff().max() <= 1e-6
    split_df = jobs.rul_train_test_split(spark, medium).select(
        "equipment_id", "data_split"
    )
    labels_pdf = split_df.join(
        jobs.rul_training_set(spark, medium), "equipment_id"
    ).toPandas()
    label_stddev = labels_pdf.groupby("data_split").days_to_failure.std(ddof=0)
    assert curve_pdf.train_rmse.iloc[-1] < label_stddev["train"]
    assert curve_pdf.test_rmse.iloc[-1] < label_stddev["test"]


def test_boosted_trees_learn_from_nulls_regardless_of_row_order(spark):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 4, 0) AS x", "IF(x IS NULL, 100, x) AS y"
    )

    def fit_and_predict(train_df):
        return fit_boosted_trees(train_df, ["x"], "y", SMALL_BOOSTING_SETTINGS).predict(
            df
        )

    assert_same_rows(fit_and_predict(df), fit_and_predict(df.repartition(7)))
    prediction_by_x = dict(fit_and_predict(df).select("x", "predicted_days").collect())
    assert (
        prediction_by_x[1]
        < prediction_by_x[2]
        < prediction_by_x[3]
        < prediction_by_x[None]
    )


def test_interval_features_do_not_leak_future_data(spark, awkward):
    tables, expected = read_raw_tables(awkward), []
    failures = records(tables["failure_history"])
    for asset in records(tables["equipment"]):
        failure_times = [
            f["failure_date"]
            for f in failures
            if f["equipment_id"] == asset["equipment_id"]
        ]
        failure_days = sorted({ts.date() for ts in failure_times if ts})
        for n, (day, next_failure_day) in enumerate(pairwise(failure_days)):
            age_days = asset["install_date"] and (day - asset["install_date"]).days
            gaps = (
                ((day - failure_days[n - 1]).days, (day - failure_days[0]).days / n)
                if n
                else (None, None)
            )
            expected.append(
                (
                    asset["equipment_id"],
                    day,
                    (next_failure_day - day).days,
                    age_days,
                    n,
                    *gaps,
                )
            )
    result_df = jobs.failure_interval_model(spark, awkward, SMALL_BOOSTING_SETTINGS)
    assert_same_rows(result_df.drop("data_split", "predicted_days"), expected)
    assert rows_by_key(
        result_df.select("equipment_id", "data_split").distinct(), "equipment_id"
    )


def test_interval_model_beats_mean_baseline_on_held_out_assets(full_size):
    intervals_pdf = full_size.intervals
    train_pdf = intervals_pdf[intervals_pdf.data_split == "train"]
    test_pdf = intervals_pdf[intervals_pdf.data_split == "test"]
    baseline_mae = (test_pdf.days_to_next - train_pdf.days_to_next.mean()).abs().mean()
    assert (test_pdf.days_to_next - test_pdf.predicted_days).abs().mean() < baseline_mae


@pytest.mark.parametrize(
    "job",
    [
        jobs.rul_model_training,
        jobs.rul_model_scoring,
        jobs.rul_boosting_curve,
        jobs.failure_interval_model,
        anomaly_jobs.seasonal_anomaly_model,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_training_data_returns_no_rows(spark, empty, job):
    assert records(job(spark, empty)) == []
