"""Update hourly vibration means from the live feed and detect anomalies with pre-fitted models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.calendar import seconds_between, timestamp_literal
from millwright.ml import anomalies
from millwright.operators.grouping import aggregate_by
from millwright.session import run_together
from millwright.sources.tables import TableFolder
from millwright.streaming.batches import EVERY_MINUTE, for_each_batch

_HOURLY_TABLE = "live_vibration_hours"
_MODELS = "models"
_HISTORY = "history_hours"
_CUTOFF = "cutoff"
_STAGED = "staged_hours"
_ANOMALY_SCHEMA = """
    series STRING, ds TIMESTAMP_NTZ, y DOUBLE, forecast DOUBLE, lower_bound DOUBLE,
    upper_bound DOUBLE, is_anomaly BOOLEAN, total DECIMAL(18, 3), samples BIGINT, hour_no BIGINT"""


def keep_vibration_anomalies(
    stream: DataFrame,
    history: DataFrame,
    target: TableFolder,
    cutoff: datetime,
    every: str | None = EVERY_MINUTE,
) -> StreamingQuery:
    """Score each hour from ``cutoff`` onwards that has a vibration reading in the stream.

    The first run fits models on ``history`` before the cutoff and persists them, along with the
    hourly totals of the remaining history. Restarts reuse those models and their cutoff. The output
    table holds the stream's running totals and is partitioned by hour. Each micro-batch overwrites
    only the affected partitions, no matter how late its readings arrive.
    """
    state = target.subfolder(f"_state/{_HOURLY_TABLE}")
    if state.is_complete(_CUTOFF):
        cutoff = state.read(_CUTOFF).first().cutoff
    else:
        _fit_on_history(history, state, cutoff)
    models = state.read(_MODELS)
    history_totals = state.read(_HISTORY)
    target.files.make_folder(target.path(_HOURLY_TABLE))

    def rescore_affected_hours(batch_df: DataFrame) -> DataFrame:
        batch_totals = _hourly_totals_since(batch_df, cutoff)
        hours = batch_totals.selectExpr(
            "array_join(collect_set(hour_no), ', ')"
        ).first()[0]
        hour_filter = f"hour_no IN ({hours or 'NULL'})"
        stored_totals = (
            target.read(_HOURLY_TABLE, _ANOMALY_SCHEMA)
            .where(hour_filter)
            .selectExpr(*batch_totals.columns)
        )
        totals = aggregate_by(
            stored_totals.union(batch_totals),
            ["series", "ds", "hour_no"],
            "CAST(sum(total) AS DECIMAL(18, 3)) AS total",
            "sum(samples) AS samples",
        )
        old_totals = history_totals.where(hour_filter).drop("hour_no")
        means = totals.join(old_totals, ["series", "ds"], "left").selectExpr(
            *totals.columns,
            "double(total + coalesce(old_total, 0)) / (samples + coalesce(old_samples, 0)) AS y",
        )
        return anomalies.detect_anomalies(means, models, cutoff)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage all updated hours before overwriting any partition. A replayed batch reuses the
        # staged data, so its readings are never double-counted.
        if not (state.is_complete(_STAGED) and state.batch_ids(_STAGED) == [batch_id]):
            state.replace_batches(_STAGED, batch_id, rescore_affected_hours(batch_df))
        target.replace_partitions(
            _HOURLY_TABLE,
            state.read(_STAGED, _ANOMALY_SCHEMA).drop("batch"),
            ["hour_no"],
        )

    return for_each_batch(stream, process_batch, target, _HOURLY_TABLE, every)


def read_anomalies(target: TableFolder) -> DataFrame:
    """Read the hourly scores that ``keep_vibration_anomalies`` writes to ``target``."""
    return target.read(_HOURLY_TABLE, _ANOMALY_SCHEMA).drop(
        "total", "samples", "hour_no"
    )


def _hourly_totals_since(readings: DataFrame, cutoff: datetime) -> DataFrame:
    post_cutoff_df = anomalies.readings_from(readings, cutoff)
    valid_df = post_cutoff_df.where(
        "equipment_id IS NOT NULL AND vibration_mm_s IS NOT NULL"
    )
    hour_no_expr = (
        f"{seconds_between(timestamp_literal(cutoff), 'ds')} DIV 3600 AS hour_no"
    )
    return anomalies.hourly_totals(valid_df).selectExpr("*", hour_no_expr)


def _fit_on_history(history: DataFrame, state: TableFolder, cutoff: datetime) -> None:
    training_df = anomalies.readings_before(history, cutoff)
    models = anomalies.fit_trend_models(anomalies.hourly_series(training_df), cutoff)
    history_totals = _hourly_totals_since(history, cutoff).withColumnsRenamed(
        {"total": "old_total", "samples": "old_samples"}
    )
    run_together(
        state.spark,
        [
            lambda: state.replace(_MODELS, models),
            lambda: state.replace(
                _HISTORY, history_totals.sortWithinPartitions("hour_no")
            ),
        ],
    )
    state.replace(
        _CUTOFF, state.spark.sql(f"SELECT {timestamp_literal(cutoff)} AS cutoff")
    )
