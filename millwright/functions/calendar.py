"""Date and time arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime

AS_OF_ENV_VAR = "MILLWRIGHT_AS_OF"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the timestamps in the tables."""
    return to_naive_utc(datetime.now(UTC))


def resolve_as_of(as_of: datetime | None = None) -> datetime:
    """Return a job's as-of time: ``as_of`` if given, else ``MILLWRIGHT_AS_OF``, else now.

    The environment variable (ISO 8601) lets a scheduler pin all jobs in a run or backfill to the
    same time.
    """
    if as_of is not None:
        return as_of
    env_value = os.environ.get(AS_OF_ENV_VAR)
    return to_naive_utc(datetime.fromisoformat(env_value)) if env_value else utc_now()


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(sep=' ')}'"


def date_literal(moment: date) -> str:
    day = to_naive_utc(moment).date() if isinstance(moment, datetime) else moment
    return f"DATE '{day.isoformat()}'"


def days_since(moment: str, as_of: date) -> str:
    """Return the calendar days from ``moment`` to ``as_of``, negative if ``moment`` is later."""
    return f"datediff({date_literal(as_of)}, CAST({moment} AS DATE))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def hours_between(start: str, end: str) -> str:
    return f"(CAST({seconds_between(start, end)} AS DOUBLE) / 3600)"


def truncate_to_day(moment: str) -> str:
    return f"CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ)"


def truncate_to_hour(moment: str) -> str:
    return f"({truncate_to_day(moment)} + hour({moment}) * INTERVAL 1 HOUR)"
