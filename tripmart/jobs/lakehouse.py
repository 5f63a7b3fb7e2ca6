"""Storage layout of the lakehouse layers under a single root folder."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.rules import RowRules
from tripmart.schemas import (
    DQ_LOG_SCHEMA,
    GOLD_SCHEMAS,
    LINEAGE_SCHEMA,
    QUARANTINE_TRIPS_SCHEMA,
    RAW_LOOKUP_SCHEMAS,
    SILVER_LOOKUP_SCHEMAS,
    SILVER_TRIPS_SCHEMA,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripmart.sources.scratch import new_scratch_path
from tripmart.sources.switches import JsonState, BlueGreenReleases
from tripmart.sources.tables import DatePartitionedTable, Periods, Table


@dataclass(frozen=True)
class StarSchema:
    """The eight gold tables in one ``folder``. ``periods`` defines the trip fact table's date partitioning."""

    spark: SparkSession
    folder: str
    periods: Periods = Periods()

    @property
    def facts(self) -> DatePartitionedTable:
        """The trip fact table."""
        return DatePartitionedTable(
            self.spark,
            f"{self.folder}/fact_trips",
            GOLD_SCHEMAS["fact_trips"],
            self.periods,
        )

    @property
    def origin(self) -> JsonState:
        """The facts' checkpoint: dimension key checksum (``keys``) and trips version (``last_change``); empty if unknown."""
        return JsonState(self.spark, f"{self.folder}/origin")

    def table(self, name: str) -> Table | DatePartitionedTable:
        """Return the named gold table."""
        return (
            self.facts
            if name == "fact_trips"
            else Table(self.spark, f"{self.folder}/{name}", GOLD_SCHEMAS[name])
        )

    def read(self, name: str) -> DataFrame:
        """Read the named gold table."""
        return self.table(name).read()

    def tables(self) -> dict[str, DataFrame]:
        """Read all gold tables, keyed by name."""
        return {name: self.read(name) for name in GOLD_SCHEMAS}


class ChangeLog(JsonState):
    """Tracks the version of the latest change to each date partition of the trips.

    Jobs log a change before applying it. Downstream steps checkpoint the last version they processed,
    so they reprocess only the partitions changed since then, even after a crash.
    """

    _ALL, _UNDATED = "all", "undated"

    def last_change(self) -> int:
        """Return the latest change version, or 0 if no change has been recorded."""
        return max(self.read().values(), default=0)

    def record(self, periods: Collection[date | None] | None = None) -> None:
        """Record an upcoming change to the partitions in ``periods`` (default: all)."""
        partition_keys = (
            [self._ALL]
            if periods is None
            else [str(period or self._UNDATED) for period in periods]
        )
        self.write(self.read() | dict.fromkeys(partition_keys, self.last_change() + 1))

    def since(self, version: int | None) -> set[date | None] | None:
        """Return the partitions changed after ``version``; None means all partitions."""
        if version is None:
            return None
        partition_keys = [
            key for key, last_version in self.read().items() if last_version > version
        ]
        if self._ALL in partition_keys:
            return None
        return {
            None if key == self._UNDATED else date.fromisoformat(key)
            for key in partition_keys
        }


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver, gold and audit tables under ``root``. Silver trips are partitioned by ``periods``."""

    spark: SparkSession
    root: str
    periods: Periods = Periods()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lakehouse"))

    @property
    def bronze_trips(self) -> Table:
        """Raw trips, partitioned by batch. Source columns are either all strings (from CSV) or all typed."""
        return Table(
            self.spark,
            f"{self.root}/bronze/trips",
            LINEAGE_SCHEMA,
            "batch_id",
            evolving=True,
        )

    def bronze_lookup(self, name: str) -> Table:
        """Return the bronze table holding the latest delivery of the named lookup."""
        schema = build_schema(
            RAW_LOOKUP_SCHEMAS[name],
            batch_id=TEXT,
            loaded_at=TIMESTAMP_NTZ,
            source_path=TEXT,
        )
        return Table(self.spark, f"{self.root}/bronze/{name}", schema)

    @property
    def silver_trips(self) -> DatePartitionedTable:
        """Deduplicated trips. Duplicates share a trip date, so they always fall in the same partition."""
        return DatePartitionedTable(
            self.spark,
            f"{self.root}/silver/trips",
            SILVER_TRIPS_SCHEMA,
            self.periods,
            evolving=True,
        )

    def silver_lookup(self, name: str) -> Table:
        """Return the cleaned silver table for the named lookup."""
        return Table(
            self.spark, f"{self.root}/silver/{name}", SILVER_LOOKUP_SCHEMAS[name]
        )

    def silver_tables(self) -> dict[str, DataFrame]:
        """Read the six cleaned silver tables, keyed by name."""
        return {
            "trips": self.silver_trips.read(),
            **{name: self.silver_lookup(name).read() for name in SILVER_LOOKUP_SCHEMAS},
        }

    @property
    def valid_trips(self) -> Table:
        """The silver trips that passed validation, partitioned by batch."""
        return Table(
            self.spark,
            f"{self.root}/silver/valid_trips",
            SILVER_TRIPS_SCHEMA,
            "batch_id",
            evolving=True,
        )

    @property
    def quarantine(self) -> Table:
        """The silver trips that failed a row-level rule, partitioned by batch."""
        return Table(
            self.spark,
            f"{self.root}/audit/quarantine_trips",
            QUARANTINE_TRIPS_SCHEMA,
            "batch_id",
            evolving=True,
        )

    @property
    def dq_log(self) -> Table:
        """The append-only log of all data quality check results."""
        return Table(
            self.spark, f"{self.root}/audit/dq_log", DQ_LOG_SCHEMA, evolving=True
        )

    @property
    def gold(self) -> BlueGreenReleases:
        """Blue-green releases of the star schema. Tables switch together because facts depend on dimension keys."""
        return BlueGreenReleases(self.spark, f"{self.root}/gold")

    def star(self) -> StarSchema:
        """Return the live star schema."""
        return StarSchema(self.spark, self.gold.live())

    @property
    def changes(self) -> ChangeLog:
        """The partition-level change log for silver and valid trips."""
        return ChangeLog(self.spark, f"{self.root}/state/changes")

    @property
    def last_merge(self) -> JsonState:
        """Checksums of the last merged ``delivery`` and the resulting ``silver``, and the version ``before`` the merge."""
        return JsonState(self.spark, f"{self.root}/state/last_merge")

    @property
    def reconciled(self) -> JsonState:
        """The version (``last_change``) up to which valid and quarantined trips are reconciled with silver."""
        return JsonState(self.spark, f"{self.root}/state/reconciled")

    def rules(self, default: RowRules) -> RowRules:
        """Return the validation thresholds saved for this lakehouse, or ``default`` if none are set."""
        thresholds = self._limits().read()
        return (
            RowRules(
                thresholds["max_distance"], date.fromisoformat(thresholds["horizon"])
            )
            if thresholds
            else default
        )

    def set_rules(self, rules: RowRules) -> None:
        """Save validation thresholds for all later runs. This can change the valid trips in any partition."""
        self.changes.record()
        self._limits().write(
            {"max_distance": rules.max_distance, "horizon": str(rules.horizon)}
        )

    def _limits(self) -> JsonState:
        return JsonState(self.spark, f"{self.root}/state/limits")
