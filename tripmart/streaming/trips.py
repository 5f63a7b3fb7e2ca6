"""Stateful streaming jobs that deduplicate trips, no matter how late a duplicate arrives.

No job overwrites the only copy of any data, so retrying the micro-batch fully recovers from a crash
during a commit. For trips without duplicates, only a key hash is shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import rounded_sum
from tripmart.operators.dedupe import keep_first_and_aggregate
from tripmart.operators.joins import join_one_to_one, filter_by_key_hash
from tripmart.operators.screens import ApproximateKeyFilter
from tripmart.parallel import run_parallel
from tripmart.plans.enrich import with_borough
from tripmart.plans.facts import SUMMARY_KEY
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import (
    FIRST_LOAD_ORDER,
    SORT_KEY,
    trip_copies,
    with_derived_columns,
)
from tripmart.schemas import (
    BIGINT,
    DATE,
    GOLD_SCHEMAS,
    SILVER_TRIPS_SCHEMA,
    TEXT,
    TRIP_KEY,
    TIMESTAMP_NTZ,
    select_fields,
    build_schema,
)
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.scratch import stage
from tripmart.sources.switches import BlueGreenReleases
from tripmart.sources.tables import DatePartitionedTable, Periods, Table, isin_null_safe
from tripmart.streaming.feed import IncrementalJob

DEMAND_WINDOWS_SCHEMA = build_schema(
    borough=TEXT,
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    trip_count=BIGINT,
)

# A trip version written by one micro-batch. `replaces` is the micro-batch ID of the version it supersedes.
_TRIP_VERSIONS_SCHEMA = build_schema(
    SILVER_TRIPS_SCHEMA, copy_count=BIGINT, replaces=BIGINT, period=DATE
)


@dataclass(frozen=True)
class SilverUpserter(IncrementalJob):
    """Deduplicate trips and count their copies, keeping the earliest-loaded row regardless of arrival order.

    Each micro-batch writes its inserted and updated trips to its own directory, partitioned by month.
    """

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert the micro-batch, deduplicating its rows against the stored versions of the same trips."""
        incoming_df = trip_copies(batch_df).select(
            *SILVER_TRIPS_SCHEMA.names, F.lit(1).alias("copy_count")
        )
        existing_df = self._versions(get_trip_months(incoming_df)).filter(
            F.col("increment") < micro_batch_id
        )
        recency_rank = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(SORT_KEY)} ORDER BY increment DESC)"
        )
        duplicate_filter = ApproximateKeyFilter.of_repeats(
            incoming_df, TRIP_KEY, existing_df
        ).staged()
        possible_duplicates_df, unique_df = duplicate_filter.split(incoming_df)
        latest_existing_df = (
            duplicate_filter.caught(existing_df)
            .withColumn("age", recency_rank)
            .filter("age = 1")
        )
        candidates_df = latest_existing_df.unionByName(
            possible_duplicates_df, allowMissingColumns=True
        )
        deduplicated_df = keep_first_and_aggregate(
            candidates_df,
            SORT_KEY,
            FIRST_LOAD_ORDER,
            copy_count=F.sum("copy_count"),
            replaces=F.max("increment"),
        )
        period = Periods().of("trip_date")
        upserts_df = (
            with_derived_columns(deduplicated_df)
            .withColumn("period", period)
            .hint("rebalance", "period")
        )
        versions_df = upserts_df.unionByName(
            unique_df.withColumn("period", period), allowMissingColumns=True
        )
        self._write(self._live_folder(), micro_batch_id, versions_df)

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Return the current silver trips, optionally filtered to ``months``."""
        return _get_current_versions(self._versions(months)).select(
            *SILVER_TRIPS_SCHEMA.names, "copy_count"
        )

    def compact(self) -> None:
        """Compact the micro-batch partitions into two, so later reads list and open fewer files. Stop the stream first.

        The last micro-batch stays separate because Spark may retry it. The result is written alongside the live
        files and readers switch to it atomically, so an interrupted compaction has no effect.
        """
        micro_batch_ids = sorted(
            map(int, self._increments(self._live_folder()).partition_values())
        )
        if len(micro_batch_ids) <= 2:
            return
        (base_id, last_id), versions_df = micro_batch_ids[-2:], self._versions(None)
        compacted_df = _get_current_versions(
            versions_df.filter(F.col("increment") < last_id)
        ).withColumn("replaces", F.lit(None).cast(BIGINT))
        last_batch_df = versions_df.filter(f"increment = {last_id}").withColumn(
            "replaces", F.when(F.isnotnull("replaces"), base_id)
        )
        with self._compactions().release() as release_dir:
            self._increments(release_dir).overwrite(versions_df.limit(0))
            self._write(release_dir, base_id, compacted_df.hint("rebalance", "period"))
            self._write(release_dir, last_id, last_batch_df.hint("rebalance", "period"))

    def _write(
        self, base_dir: str, micro_batch_id: int, versions_df: DataFrame
    ) -> None:
        batch_table = Table(
            self.spark,
            f"{self._increments(base_dir).path}/increment={micro_batch_id}",
            _TRIP_VERSIONS_SCHEMA,
            "period",
        )
        batch_table.overwrite(versions_df)

    def _versions(self, months: Collection[date | None] | None) -> DataFrame:
        versions_df = self._increments(self._live_folder()).read_or_empty()
        return (
            versions_df
            if months is None
            else versions_df.filter(isin_null_safe(F.col("period"), months))
        )

    def _increments(self, base_dir: str) -> Table:
        return Table(
            self.spark,
            f"{base_dir}/trips",
            build_schema(_TRIP_VERSIONS_SCHEMA, increment=BIGINT),
            "increment",
        )

    def _live_folder(self) -> str:
        return self._compactions().live() if self._compactions().count() else self.root

    def _compactions(self) -> BlueGreenReleases:
        return BlueGreenReleases(self.spark, f"{self.root}/compacted")


@dataclass(frozen=True)
class SummaryUpdater(IncrementalJob):
    """Incrementally maintain the daily zone summary of valid trips."""

    rules: RowRules = STANDARD_RULES

    @property
    def summary(self) -> BlueGreenTable:
        """The table of valid trip counts and revenue per day and pickup location; its size is bounded by days x zones."""
        return BlueGreenTable(
            self.spark, f"{self.root}/summary", GOLD_SCHEMAS["fact_daily_zone_summary"]
        )

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert the micro-batch into the stored trips and recompute the affected summary groups.

        Recomputing drops empty groups and excludes superseded rows without subtraction, which cannot undo a NaN.
        """
        upserter = SilverUpserter(self.spark, self.root)
        affected_keys_df, _ = run_parallel(
            self.spark,
            lambda: stage(trip_copies(batch_df).select(*SUMMARY_KEY).distinct()),
            lambda: upserter.add(batch_df, micro_batch_id),
        )
        recomputed_df = (
            filter_by_key_hash(
                self.rules.passing(upserter.read(get_trip_months(affected_keys_df))),
                affected_keys_df,
                SUMMARY_KEY,
            )
            .groupBy(*SUMMARY_KEY)
            .agg(
                F.count("*").alias("total_trips"),
                rounded_sum("total_amount").alias("total_revenue"),
            )
        )
        self.summary.replace(
            filter_by_key_hash(
                self.summary.read(), affected_keys_df, SUMMARY_KEY, "left_anti"
            ).unionByName(recomputed_df)
        )


@dataclass(frozen=True)
class DemandWindowAggregator(IncrementalJob):
    """Count distinct trips per pickup borough over a sliding window, up to the latest valid trip date (``horizon``)."""

    zones: DataFrame
    length: str = "60 minutes"
    slide: str = "15 minutes"
    horizon: date = STANDARD_RULES.horizon
    periods: Periods = Periods()

    def add(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Find trips not seen in earlier micro-batches, store their keys, and update the window counts."""
        seen_schema = build_schema(
            select_fields(SILVER_TRIPS_SCHEMA, TRIP_KEY), increment=BIGINT
        )
        seen_table = DatePartitionedTable(
            self.spark,
            f"{self.root}/seen",
            seen_schema,
            self.periods,
            "pickup_datetime",
        )
        keys_df = (
            trip_copies(batch_df)
            .filter(F.col("trip_date") <= self.horizon)
            .select(*TRIP_KEY)
        )
        existing_df = seen_table.read(seen_table.periods_of(keys_df)).filter(
            F.col("increment") < micro_batch_id
        )
        duplicate_filter = ApproximateKeyFilter.of_repeats(
            keys_df, TRIP_KEY, existing_df
        ).staged()
        possible_duplicates_df, unique_df = duplicate_filter.split(keys_df)
        unseen_df = join_one_to_one(
            possible_duplicates_df.distinct(),
            duplicate_filter.caught(existing_df),
            TRIP_KEY,
            "left_anti",
        )
        new_trips_df = stage(seen_table.gathered(unseen_df).unionByName(unique_df))
        run_parallel(
            self.spark,
            lambda: seen_table.append(
                new_trips_df.withColumn("increment", F.lit(micro_batch_id))
            ),
            lambda: self._count(new_trips_df, micro_batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current trip counts per borough and window."""
        return self._windows().read().drop("increment")

    def _count(self, new_trips_df: DataFrame, micro_batch_id: int) -> None:
        """Update the window counts idempotently: counts tagged with this micro-batch ID or a later one already include it."""
        windows_table = self._windows()
        pickups_df = (
            with_borough(new_trips_df, self.zones)
            .select("borough", F.window("pickup_datetime", self.length, self.slide))
            .selectExpr(
                "borough",
                "window.start AS window_start",
                "window.end AS window_end",
                "1 AS trip_count",
            )
        )
        idempotent_count_sql = f"coalesce(max(if(increment >= {micro_batch_id}, trip_count, NULL)), sum(trip_count)) AS trip_count"
        windows_table.replace(
            windows_table.read()
            .unionByName(pickups_df, allowMissingColumns=True)
            .groupBy("borough", "window_start", "window_end")
            .agg(F.expr(idempotent_count_sql), F.lit(micro_batch_id).alias("increment"))
        )

    def _windows(self) -> BlueGreenTable:
        """Return the window counts table. Its size is bounded by boroughs x windows, so a full rewrite is cheap."""
        return BlueGreenTable(
            self.spark,
            f"{self.root}/windows",
            build_schema(DEMAND_WINDOWS_SCHEMA, increment=BIGINT),
        )


def get_trip_months(trips: DataFrame) -> set[date | None]:
    """Return the first day of each month in ``trips``, plus None if any trip date is null."""
    return {
        month
        for (month,) in trips.select(Periods().of("trip_date")).distinct().collect()
    }


def _get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the trip versions that are not superseded by another row in ``versions_df``."""
    superseded_df = versions_df.filter("replaces IS NOT NULL").select(
        *TRIP_KEY, F.col("replaces").alias("increment")
    )
    possibly_superseded_df, current_df = ApproximateKeyFilter.of(
        superseded_df, superseded_df.columns
    ).split(versions_df)
    return join_one_to_one(
        possibly_superseded_df, superseded_df, superseded_df.columns, "left_anti"
    ).unionByName(current_df)
