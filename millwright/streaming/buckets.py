"""Per-asset tables that streaming jobs update by overwriting only the affected buckets."""

from __future__ import annotations

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from millwright.session import materialize
from millwright.sources.schemas import WHOLE, make_schema
from millwright.sources.tables import TableFolder


class BucketedSummary:
    """A stream's running summary, hash-bucketed by ``equipment_id``.

    Each bucket is double-buffered across two slots. A micro-batch reads the slot most recently
    written by an earlier batch and writes to the other, so a replay after a failure starts from
    the same state as the original attempt. The bucket count is fixed on the first run.
    """

    def __init__(self, state: TableFolder, buckets: int):
        existing_tables = [
            name for name in state.names() if name.startswith("buckets_")
        ]
        self.state = state
        self.name = existing_tables[0] if existing_tables else f"buckets_{buckets}"
        self.all_buckets = range(int(self.name.removeprefix("buckets_")))
        self.bucket = F.pmod(F.hash("equipment_id"), F.lit(len(self.all_buckets)))

    def buckets_of(self, df: DataFrame) -> list[int]:
        return (
            df.where("equipment_id IS NOT NULL")
            .agg(F.collect_set(self.bucket))
            .first()[0]
        )

    def write(
        self, df: DataFrame, batch_id: int, current_slots: dict[int, int]
    ) -> dict[int, int]:
        """Write each bucket in ``df`` to its inactive slot and return the new slot mapping."""
        new_slots = [1 - current_slots.get(bucket, 1) for bucket in self.all_buckets]
        slot = F.get(F.expr(f"array({', '.join(map(str, new_slots))})"), self.bucket)
        metadata_columns = {
            "batch": F.lit(batch_id).cast(WHOLE),
            "slot": slot,
            "bucket": self.bucket,
        }
        bucketed_df = df.withColumns(metadata_columns).hint("rebalance", "bucket")
        self.state.replace_partitions(self.name, bucketed_df, ["slot", "bucket"])
        return dict(enumerate(new_slots))

    def slots_before(self, batch_id: int, buckets: Collection[int]) -> dict[int, int]:
        """Map each non-empty bucket in ``buckets`` to the slot last written before ``batch_id``."""
        stored_df = self._stored(StructType()).where(F.col("bucket").isin(*buckets))
        prior_by_bucket = stored_df.where(F.col("batch") < batch_id).groupBy("bucket")
        return dict(prior_by_bucket.agg(F.max_by("slot", "batch")).collect())

    def read(self, schema: StructType, slots: dict[int, int]) -> DataFrame:
        """Read the partitions selected by ``slots``, a mapping from bucket to slot."""
        partition_ids = [2 * bucket + slot for bucket, slot in slots.items()]
        partition_filter = (2 * F.col("bucket") + F.col("slot")).isin(partition_ids)
        return self._stored(schema).where(partition_filter).select(*schema.names)

    def _stored(self, data_schema: StructType) -> DataFrame:
        schema = make_schema(
            data_schema, batch=WHOLE, slot=IntegerType(), bucket=IntegerType()
        )
        return self.state.read(self.name, schema)


class BucketedTable:
    """An output table, partitioned by ``bucket``, that tracks the version of its dependencies."""

    def __init__(self, target: TableFolder, name: str):
        self.target = target
        self.name = name

    def reflects(self, dependency_version: str) -> bool:
        return self.target.files.exists(self._mark(dependency_version))

    def replace_all(self, df: DataFrame, dependency_version: str) -> None:
        self.target.replace(self.name, df.hint("rebalance", "bucket"), ["bucket"])
        if not any(
            "=" in name
            for name in self.target.files.names_in(self.target.path(self.name))
        ):
            # An empty partitioned write produces no data files, so the schema would be lost.
            self.target.empty_partition(self.name, "bucket=0", df.drop("bucket"))
        self.target.files.make_folder(self._mark(dependency_version))

    def replace_buckets(self, df: DataFrame, buckets: Collection[int]) -> None:
        """Overwrite ``buckets`` with ``df``, truncating any that have no rows in ``df``."""
        df = materialize(df.hint("rebalance", "bucket"))
        existing_df = self.target.read(self.name, df.schema).where(
            F.col("bucket").isin(*buckets)
        )
        stale_buckets = (
            existing_df.select("bucket")
            .subtract(df.select("bucket").distinct())
            .collect()
        )
        self.target.replace_partitions(self.name, df, ["bucket"])
        for (bucket,) in stale_buckets:
            self.target.empty_partition(
                self.name, f"bucket={bucket}", df.drop("bucket")
            )

    def _mark(self, dependency_version: str) -> str:
        digest = hashlib.sha256(dependency_version.encode()).hexdigest()[:16]
        return f"{self.target.path(self.name)}/_inputs-{digest}"


def read_bucketed_table(target: TableFolder, name: str) -> DataFrame:
    """Read a ``BucketedTable`` without its ``bucket`` partition column."""
    return target.read(name).drop("bucket")
