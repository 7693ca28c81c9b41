"""Rules for deriving alarms, health scores and statuses from sensor values."""

from __future__ import annotations

from dataclasses import dataclass

from millwright.functions.text import is_in

DOWN_STATUSES = ("CRITICAL", "OFFLINE")
UNHEALTHY_STATUSES = ("CRITICAL", "WARNING", "OFFLINE")


@dataclass(frozen=True)
class SensorLimit:
    """The safe operating range for a sensor type.

    ``own_threshold`` names the equipment column that overrides ``high`` when it is not null.
    """

    sensor_type: str
    unit: str
    low: float
    high: float
    own_threshold: str | None = None

    @property
    def threshold_low(self) -> str:
        return f"CAST({self.low} AS DECIMAL(8, 2))"

    @property
    def threshold_high(self) -> str:
        """The effective upper limit, as a SQL expression over the asset's equipment row."""
        return f"CAST(coalesce({self.own_threshold or 'NULL'}, {self.high}) AS DECIMAL(8, 2))"


# The fleet-wide alarm limits.
SENSOR_LIMITS = (
    SensorLimit("vibration_mm_s", "mm/s", 0, 6, "vibration_threshold"),
    SensorLimit("temperature_c", "°C", -20, 85, "temperature_threshold"),
    SensorLimit("pressure_bar", "bar", 2, 12, "pressure_threshold"),
    SensorLimit("current_a", "A", 0, 50),
    SensorLimit("operational_hours", "h", 0, 50_000),
)


@dataclass(frozen=True)
class HealthPolicy:
    """Thresholds and penalties for classifying sensor readings and scoring asset health.

    All comparisons use decimal arithmetic, so a value exactly at a limit never counts as a breach.
    """

    limits: tuple[SensorLimit, ...] = SENSOR_LIMITS
    warning_margin: float = 0.1
    critical_sensor_cost: float = 22.5
    warning_sensor_cost: float = 10
    critical_below: float = 30
    warning_below: float = 60
    notify_below: float = 20
    trend_points: int = 5

    @property
    def sensor_types(self) -> tuple[str, ...]:
        return tuple(limit.sensor_type for limit in self.limits)

    def is_breached(self, value: str, low: str, high: str) -> str:
        return f"({value} > {high} OR {value} < {low})"

    def is_near_limit(self, value: str, low: str, high: str) -> str:
        """Check whether a value is in range but near the upper limit, which may be negative."""
        exceeds_warning = f"{value} > {high} - {self.warning_margin} * abs({high})"
        return f"({exceeds_warning} AND NOT {self.is_breached(value, low, high)})"

    def score(self, critical_count: str, warning_count: str) -> str:
        """Return 100 minus a penalty for each critical or warning sensor, floored at 0."""
        penalty = (
            f"{self.critical_sensor_cost} * {critical_count}"
            f" + {self.warning_sensor_cost} * {warning_count}"
        )
        return f"CAST(greatest(0, 100 - ({penalty})) AS DECIMAL(4, 1))"

    def status(self, score: str, register_status: str) -> str:
        """Map a health score to a status. OFFLINE in the asset register takes precedence."""
        return f"""
            CASE WHEN {register_status} = 'OFFLINE' THEN 'OFFLINE'
                 WHEN {score} < {self.critical_below} THEN 'CRITICAL'
                 WHEN {score} < {self.warning_below} THEN 'WARNING'
                 ELSE 'OPERATIONAL' END"""

    def needs_notification(self, score: str, status: str) -> str:
        """Check whether an asset's score and status require notifying technicians immediately."""
        return f"({score} < {self.notify_below} AND {is_in(status, DOWN_STATUSES)})"


DEFAULT_POLICY = HealthPolicy()


def threshold_status(
    vibration: str,
    temperature: str,
    vibration_limit: str,
    temperature_limit: str,
    severity_first: bool = False,
) -> str:
    """Return WARNING if vibration or temperature exceeds 90% of its limit, else HEALTHY.

    By default WARNING is evaluated first, so CRITICAL is only reachable with a negative vibration
    limit. With ``severity_first``, any vibration above its limit is CRITICAL.
    """
    exceeds_warning = f"{vibration} > 0.9 * {vibration_limit} OR {temperature} > 0.9 * {temperature_limit}"
    warning_case = f"WHEN {exceeds_warning} THEN 'WARNING'"
    critical_case = f"WHEN {vibration} > {vibration_limit} THEN 'CRITICAL'"
    cases = (
        (critical_case, warning_case)
        if severity_first
        else (warning_case, critical_case)
    )
    return f"CASE {' '.join(cases)} ELSE 'HEALTHY' END"


def threshold_score(
    vibration: str, temperature: str, vibration_limit: str, temperature_limit: str
) -> str:
    """Return the smaller of the vibration and temperature headroom, as a percentage.

    Negative if a limit is exceeded, and null unless both sensors have a value and a non-zero limit.
    """
    vibration_headroom = _headroom_pct(vibration, vibration_limit)
    temperature_headroom = _headroom_pct(
        f"abs({temperature})", f"abs({temperature_limit})"
    )
    return f"""
        IF({vibration_headroom} IS NULL OR {temperature_headroom} IS NULL, NULL,
           least({vibration_headroom}, {temperature_headroom}))"""


def _headroom_pct(value: str, limit: str) -> str:
    # Keep enough decimal places in the quotient to avoid double rounding near a halfway value.
    numerator = f"CAST(100 * ({limit} - {value}) AS DECIMAL(24, 10))"
    return f"CAST(try_divide({numerator}, {limit}) AS DECIMAL(12, 1))"


def trend_direction(slope: str) -> str:
    """Map a slope to INCREASING, DECREASING or STABLE. A null slope is STABLE."""
    return f"""
        CASE WHEN {slope} > 0 THEN 'INCREASING'
             WHEN {slope} < 0 THEN 'DECREASING'
             ELSE 'STABLE' END"""
