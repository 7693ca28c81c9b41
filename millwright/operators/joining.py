"""Size-checked broadcast hints for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Roughly 100 MB for a DataFrame with a few short columns.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most ``BROADCAST_ROWS`` rows.

    Uses the known upper bound ``at_most`` if given, and otherwise counts the rows. Adaptive query
    execution (AQE) only detects a small join side after shuffling the large one, so checking up
    front avoids that shuffle. A larger DataFrame is returned unchanged and uses a shuffle join,
    with skewed keys split at runtime.
    """
    row_count = df.count() if at_most is None else at_most
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df
