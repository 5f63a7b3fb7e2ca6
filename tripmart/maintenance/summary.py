"""Update the daily zone summary incrementally, one batch at a time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.money import money_sum
from tripmart.parallel import run_parallel
from tripmart.plans.facts import SUMMARY_KEY, daily_zone_summary
from tripmart.schemas import GOLD_SCHEMAS, INT, TEXT, build_schema
from tripmart.sources.records import from_records
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.tables import Table

INCREMENTAL_SUMMARY_SCHEMA = build_schema(
    GOLD_SCHEMAS["fact_daily_zone_summary"], batch_count=INT, last_batch_id=TEXT
)
_PROCESSED_BATCHES_SCHEMA = build_schema(batch_id=TEXT)


@dataclass(frozen=True)
class IncrementalSummary(BlueGreenTable):
    """Trip counts and revenue per day and location, with a log of applied batches.

    Both are published together, so each batch is counted exactly once even if a run fails midway.
    The summary's size is bounded by the number of dates and locations, so a full rewrite is cheap.
    """

    schema: StructType = INCREMENTAL_SUMMARY_SCHEMA

    def applied_batches(self) -> set[str]:
        """Return the IDs of the batches already included in the summary."""
        return (
            {row.batch_id for row in self._ledger_in(self.live()).read().collect()}
            if self.count()
            else set()
        )

    def apply(self, trips: DataFrame, batch_id: str) -> bool:
        """Merge one batch of ``trips`` and return True, or return False if it was already applied."""
        applied_ids = self.applied_batches()
        if batch_id in applied_ids:
            return False
        batch_summary = daily_zone_summary(trips.filter(F.col("batch_id") == batch_id))
        merged = (
            self.read()
            .unionByName(
                batch_summary.withColumns(
                    {"batch_count": F.lit(1), "last_batch_id": F.lit(batch_id)}
                )
            )
            .groupBy(*SUMMARY_KEY)
            .agg(
                F.sum("total_trips").alias("total_trips"),
                money_sum("total_revenue").alias("total_revenue"),
                F.sum("batch_count").alias("batch_count"),
                F.max("last_batch_id").alias("last_batch_id"),
            )
        )
        batch_log = from_records(
            self.spark, zip(applied_ids | {batch_id}), _PROCESSED_BATCHES_SCHEMA
        ).coalesce(1)
        with self.release() as release_dir:
            run_parallel(
                self.spark,
                lambda: self.table_in(release_dir).overwrite(merged),
                lambda: self._ledger_in(release_dir).overwrite(batch_log),
            )
        return True

    def _ledger_in(self, release_dir: str) -> Table:
        return Table(
            self.spark, f"{release_dir}/applied_batches", _PROCESSED_BATCHES_SCHEMA
        )
