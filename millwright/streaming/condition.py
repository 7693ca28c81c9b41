"""Incrementally update health, alerts and remaining useful life as live readings arrive.

Historical readings are scanned once. After that, each job maintains a summary of a few rows per
asset, merges every micro-batch into it and derives its output table from it. Both are bucketed by
asset, and a micro-batch overwrites only the buckets it has readings for. The full table is
recomputed only when another dependency changes, such as the equipment table or the date.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.calendar import utc_now
from millwright.functions.condition import DEFAULT_POLICY, HealthPolicy
from millwright.operators import alerts, health, readings, remaining_life
from millwright.operators.notifications import critical_assets
from millwright.sources.outbox import Outbox
from millwright.sources.tables import TableFolder
from millwright.streaming.batches import (
    EVERY_FIVE_MINUTES,
    EVERY_MINUTE,
    Clock,
    for_each_batch,
    with_heartbeat,
)
from millwright.streaming.buckets import (
    BucketedSummary,
    BucketedTable,
    read_bucketed_table,
)

Reducer = Callable[[DataFrame, DataFrame | None], DataFrame]
Transform = Callable[[DataFrame], DataFrame]

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class ConditionMonitor:
    """Starts the condition monitoring jobs for a ``stream`` of wide-format readings.

    ``history`` and ``values`` are the wide-format and long-format readings not in the stream.
    ``source`` holds the equipment and failure tables, and output tables are written to ``target``.
    Choose ``buckets`` so that each bucket holds at most about a million assets.
    """

    stream: DataFrame
    history: DataFrame
    values: DataFrame | None
    source: TableFolder
    target: TableFolder
    policy: HealthPolicy = DEFAULT_POLICY
    clock: Clock = utc_now
    buckets: int = DEFAULT_BUCKETS

    def keep_threshold_health(
        self, trigger_interval: str | None = EVERY_MINUTE
    ) -> StreamingQuery:
        """Maintain ``threshold_health`` from each asset's latest wide reading by event time."""

        def build_output(latest_df: DataFrame) -> DataFrame:
            return health.threshold_health(self.source.read("equipment"), latest_df)

        get_latest = readings.latest_readings
        return self._keep(
            "threshold_health",
            lambda df, _: get_latest(df),
            get_latest,
            build_output,
            trigger_interval,
        )

    def keep_fleet_health(
        self, trigger_interval: str | None = EVERY_MINUTE, outbox: Outbox | None = None
    ) -> StreamingQuery:
        """Maintain ``fleet_health`` from the per-sensor summary.

        If ``outbox`` is given, also publish each five-minute check while any asset is critical.
        """

        def build_output(summary_df: DataFrame) -> DataFrame:
            return health.fleet_health(
                self.source.read("equipment"), summary_df, self.policy
            )

        def notify() -> None:
            if outbox is not None and not outbox.has_check(now := self.clock()):
                health_df = read_bucketed_table(self.target, "fleet_health")
                outbox.publish(critical_assets(health_df, self.policy), now)

        summarize = readings.sensor_summary
        merge = readings.merge_summaries
        return self._keep(
            "fleet_health",
            summarize,
            merge,
            build_output,
            trigger_interval,
            afterwards=notify,
        )

    def keep_sensor_alerts(
        self, trigger_interval: str | None = EVERY_MINUTE
    ) -> StreamingQuery:
        """Maintain ``sensor_alerts`` from each sensor's most recent values.

        The summary retains several values per sensor, so late data can still change a trend.
        """

        def build_output(recent_df: DataFrame) -> DataFrame:
            trends = readings.sensor_trends(recent_df)
            return alerts.sensor_alerts(
                self.source.read("equipment"), trends, self.policy
            )

        def summarize(wide_df: DataFrame, values_df: DataFrame | None) -> DataFrame:
            points = self.policy.trend_points
            return readings.get_recent_values(
                readings.prefilter_recent_readings(wide_df, points), values_df, points
            )

        merge = partial(readings.keep_recent, points=self.policy.trend_points)
        return self._keep(
            "sensor_alerts", summarize, merge, build_output, trigger_interval
        )

    def keep_rul_predictions(
        self, trigger_interval: str | None = EVERY_FIVE_MINUTES
    ) -> StreamingQuery:
        """Maintain ``rul_predictions`` from each sensor's peak and latest value.

        Day counts are relative to ``clock``. ``prediction_ts`` is when a row was last computed.
        """

        def build_output(summary_df: DataFrame) -> DataFrame:
            now = self.clock()
            equipment = self.source.read("equipment")
            failures = self.source.read("failure_history")
            profiles = remaining_life.build_asset_profiles(
                equipment, summary_df, failures, now, self.policy
            )
            return remaining_life.rul_predictions(profiles, now)

        def get_extra_version() -> str:
            return f"{self.source.version('failure_history')} {self.clock().date()}"

        summarize = readings.sensor_summary
        merge = readings.merge_summaries
        return self._keep(
            "rul_predictions",
            summarize,
            merge,
            build_output,
            trigger_interval,
            get_extra_version,
        )

    def _keep(
        self,
        name: str,
        summarize: Reducer,
        merge: Transform,
        build_output: Transform,
        trigger_interval: str | None,
        get_extra_version: Callable[[], str] = lambda: "",
        afterwards: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Merge each micro-batch into the running summary and recompute the affected buckets.

        ``get_extra_version`` returns a version string for any dependencies other than readings,
        equipment and policy. ``afterwards`` runs on every trigger, even if nothing has changed.
        """
        summary = BucketedSummary(self.target.subfolder(f"_state/{name}"), self.buckets)
        table = BucketedTable(self.target, name)
        empty_values = None if self.values is None else self.values.limit(0)
        summary_schema = summarize(self.history, empty_values).schema

        def update_summary(batch_df: DataFrame, batch_id: int) -> dict[int, int]:
            """Merge a micro-batch into the summary and return the slots of the changed buckets."""
            if batch_id == 0:
                initial_df = summarize(
                    readings.union_readings(self.history, batch_df), self.values
                )
                return summary.write(initial_df, batch_id, {})
            if not (affected_buckets := summary.buckets_of(batch_df)):
                return {}
            slots = summary.slots_before(batch_id, affected_buckets)
            merged_df = merge(
                summary.read(summary_schema, slots).unionByName(
                    summarize(batch_df, empty_values)
                )
            )
            slots = summary.write(merged_df, batch_id, slots)
            return {bucket: slots[bucket] for bucket in affected_buckets}

        def compute_buckets(slots: dict[int, int]) -> DataFrame:
            return build_output(summary.read(summary_schema, slots)).withColumn(
                "bucket", summary.bucket
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            dependency_version = f"{self.source.version('equipment')} {self.policy} {get_extra_version()}"
            changed_slots = update_summary(batch_df, batch_id)
            if batch_id == 0:
                table.replace_all(compute_buckets(changed_slots), dependency_version)
            elif not table.reflects(dependency_version):
                current_slots = summary.slots_before(batch_id + 1, summary.all_buckets)
                table.replace_all(compute_buckets(current_slots), dependency_version)
            elif changed_slots:
                table.replace_buckets(compute_buckets(changed_slots), changed_slots)
            afterwards()

        return for_each_batch(
            with_heartbeat(self.stream),
            process_batch,
            self.target,
            name,
            trigger_interval,
        )
