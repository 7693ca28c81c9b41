"""Heuristic days-to-failure estimate, training label and risk bands."""

from __future__ import annotations

from millwright.functions.numbers import clamp
from millwright.functions.text import case_when

# Days subtracted from the remaining life for each health status.
STATUS_PENALTIES = {"CRITICAL": 150, "OFFLINE": 170, "WARNING": 80}
# Inclusive upper bound of each risk band, in days. Anything higher is HEALTHY.
RISK_BANDS = {"IMMINENT": 7, "SOON": 30, "MONITOR": 90}
AT_RISK_BANDS = ("IMMINENT", "SOON")
# Estimates and labels are clamped to this range, in days.
SHORTEST_LIFE, LONGEST_LIFE = 5, 365
# Default "days since last failure" values for assets that have never failed.
NEVER_FAILED_FEATURE = 365
NEVER_FAILED_LABEL = 200
# Baseline health score, and the adjustment in days per point above or below it.
NEUTRAL_SCORE, DAYS_PER_POINT = 50, 1.5
LABEL_NOISE_DAYS = 30


def status_penalty(status: str) -> str:
    return case_when(status, STATUS_PENALTIES, otherwise=0)


def round_and_clamp_days(days: str) -> str:
    """Clamp an estimate to the allowed range and round it half up to whole days."""
    return f"CAST(round({clamp(days, SHORTEST_LIFE, LONGEST_LIFE)}) AS INT)"


def estimated_days(days_since_failure: str, status: str, health_score: str) -> str:
    """Estimate days to failure: days since last failure - status penalty + health adjustment."""
    health_adjustment = f"({health_score} - {NEUTRAL_SCORE}) * {DAYS_PER_POINT}"
    return round_and_clamp_days(
        f"({days_since_failure} - {status_penalty(status)} + {health_adjustment})"
    )


def label_base(days_since_failure: str, status: str) -> str:
    """Return the training label before noise. Null ``days_since_failure`` means never failed."""
    return f"coalesce({days_since_failure}, {NEVER_FAILED_LABEL}) - {status_penalty(status)}"


def risk_band(days: str) -> str:
    """Bucket a whole number of days into IMMINENT, SOON, MONITOR or HEALTHY."""
    cases = " ".join(
        f"WHEN {days} <= {max_days} THEN '{band}'"
        for band, max_days in RISK_BANDS.items()
    )
    return f"CASE {cases} ELSE 'HEALTHY' END"
