"""Features, labels and heuristic estimates of each asset's remaining useful life (RUL)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from millwright.functions import remaining_life as rules
from millwright.functions.calendar import days_since, timestamp_literal
from millwright.functions.chance import (
    DEFAULT_SEED,
    random_int_between,
    bernoulli_trial,
)
from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.operators.failures import failure_statistics
from millwright.operators.health import score_asset_health

# Maps each of the first five features to the sensor whose all-time peak it holds.
PEAK_FEATURES = {
    "vibration": "vibration_mm_s",
    "temperature": "temperature_c",
    "pressure": "pressure_bar",
    "current_a": "current_a",
    "rpm": "rpm",
}
FEATURES = (
    *PEAK_FEATURES,
    "equipment_age_days",
    "days_since_maintenance",
    "failure_count",
    "avg_downtime",
    "avg_failure_cost",
    "days_since_last_failure",
)
LABEL_COLUMN = "days_to_failure"


def build_asset_profiles(
    equipment: DataFrame,
    summary: DataFrame,
    failures: DataFrame,
    as_of: date,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute health and features for each asset with readings, in one pass over the readings.

    The other functions in this module are projections of this table.
    """
    failure_stats = failure_statistics(failures, as_of)
    return (
        score_asset_health(equipment, summary, policy)
        .join(failure_stats, "equipment_id", "left")
        .selectExpr(
            "*",
            *(
                f"coalesce(double(peak_{s}), 0) AS {name}"
                for name, s in PEAK_FEATURES.items()
            ),
            f"{days_since('install_date', as_of)} AS equipment_age_days",
            f"{days_since('last_service_date', as_of)} AS days_since_maintenance",
            "coalesce(failures, 0) AS failure_count",
            "coalesce(mean_downtime_hours, 0) AS avg_downtime",
            "coalesce(mean_impact, 0) AS avg_failure_cost",
            f"""coalesce(days_since_failure, {rules.NEVER_FAILED_FEATURE})
                AS days_since_last_failure""",
        )
        .drop(*(column for column in summary.columns if column != "equipment_id"))
    )


def rul_features(profiles: DataFrame) -> DataFrame:
    """Select each asset's features: five sensor peaks, two ages and four failure statistics."""
    return profiles.selectExpr("equipment_id", *FEATURES)


def rul_training_set(profiles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the features with a synthetic label.

    The label is the days since the last failure, minus a penalty, plus noise. It is derived from a
    feature (target leakage), so a good fit says nothing about real failures. Use
    ``failure_intervals`` for observed labels.
    """
    max_noise_days = rules.LABEL_NOISE_DAYS
    noise = random_int_between(
        -max_noise_days, max_noise_days, "equipment_id", seed, "label noise"
    )
    return profiles.selectExpr(
        "equipment_id",
        *FEATURES,
        f"{rules.label_base('days_since_failure', 'health_status')} AS label_base",
        f"{rules.round_and_clamp_days(f'(label_base + {noise})')} AS {LABEL_COLUMN}",
    )


def split_train_test(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a deterministic ``data_split`` column that puts all rows of an asset in one split."""
    is_test = bernoulli_trial(test_fraction, "equipment_id", seed, "held out")
    return examples.selectExpr("*", f"IF({is_test}, 'test', 'train') AS data_split")


def rul_predictions(profiles: DataFrame, as_of: datetime) -> DataFrame:
    """Return the heuristic days-to-failure estimate and risk band for each rated asset."""
    days_to_failure = rules.estimated_days(
        "days_since_last_failure", "health_status", "health_score"
    )
    return profiles.where("is_rated").selectExpr(
        "equipment_id",
        "equipment_name",
        "equipment_type",
        "health_status AS status",
        "health_score",
        "vibration",
        "temperature",
        "pressure",
        "current_a",
        "failure_count",
        f"{days_to_failure} AS predicted_days_to_failure",
        f"{rules.risk_band('predicted_days_to_failure')} AS failure_risk",
        f"{timestamp_literal(as_of)} AS prediction_ts",
    )
