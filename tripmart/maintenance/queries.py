"""Seed an initial state from a directory of source tables and run each maintenance job against it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.lakehouse import Lakehouse
from tripmart.jobs.silver import write_trips
from tripmart.jobs.validation import route_batches
from tripmart.maintenance import layout
from tripmart.maintenance.deliveries import (
    MERGE_REPORT_SCHEMA,
    merge_batch,
    roll_back_batch,
)
from tripmart.maintenance.quarantine import release_quarantine
from tripmart.maintenance.summary import IncrementalSummary
from tripmart.maintenance.vendors import merge_name_changes, rekey_facts
from tripmart.operators.joins import join_one_to_one
from tripmart.parallel import run_parallel
from tripmart.plans.dimensions import dim_vendor
from tripmart.plans.enrich import with_vendor
from tripmart.plans.mart import Mart
from tripmart.plans.rules import RowRules
from tripmart.schemas import (
    BIGINT,
    DATE,
    GOLD_SCHEMAS,
    SILVER_TRIPS_SCHEMA,
    build_schema,
)
from tripmart.sources.records import from_records
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.scratch import new_scratch_path, stage
from tripmart.sources.tables import DatePartitionedTable, Table, rebalance_by

VENDOR_CHANGE_CUTOFF_DATE = date(2019, 3, 1)
EXPORT_LOAD_CUTOFF_DATE = date(2019, 5, 1)
RELAXED_RULES = RowRules(max_distance=500, horizon=date(2020, 12, 31))


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches sequentially into an empty silver table, and return one report row per merge."""
    mart = Mart(spark, data_dir)
    silver = Lakehouse.in_scratch(spark).silver_trips
    return from_records(
        spark,
        [merge_batch(silver, mart.raw_trips, batch_id) for batch_id in mart.batch_ids],
        MERGE_REPORT_SCHEMA,
    )


def batch_rollback(
    spark: SparkSession, data_dir: str, batch_id: str = "batch_04"
) -> DataFrame:
    """Load bronze and silver, roll back one batch, and return the outcome for each of its trips."""
    mart = Mart(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    run_parallel(
        spark,
        lambda: lake.bronze_trips.overwrite(mart.raw_trips),
        lambda: write_trips(lake.silver_trips, mart.raw_trips),
    )
    return roll_back_batch(lake, batch_id)


def quarantine_release(
    spark: SparkSession, data_dir: str, rules: RowRules = RELAXED_RULES
) -> DataFrame:
    """Route all trips using the standard rules, then release quarantined trips that pass ``rules``."""
    mart = Mart(spark, data_dir)
    lake = Lakehouse.in_scratch(spark)
    rebalanced = mart.silver_trips.hint("rebalance", "batch_id")
    trips, batch_ids = run_parallel(
        spark, lambda: stage(rebalanced), lambda: mart.batch_ids
    )
    route_batches(lake, trips, batch_ids)
    return release_quarantine(lake, rules)


def dim_vendor_incremental_merge(
    spark: SparkSession, data_dir: str, cutoff_date: date = VENDOR_CHANGE_CUTOFF_DATE
) -> DataFrame:
    """Seed the vendor dimension with name changes before ``cutoff_date``, then merge in the rest."""
    dimension, later_changes = _seed_vendor_dimension(
        Mart(spark, data_dir), cutoff_date
    )
    return merge_name_changes(dimension, later_changes)


def fact_rekey_after_rename(
    spark: SparkSession, data_dir: str, cutoff_date: date = VENDOR_CHANGE_CUTOFF_DATE
) -> DataFrame:
    """Load facts against the pre-cutoff vendor dimension, then merge later changes and rekey the facts."""
    mart = Mart(spark, data_dir)
    dimension, later_changes = _seed_vendor_dimension(mart, cutoff_date)
    old_dimension = dimension.read()
    facts = DatePartitionedTable(
        spark,
        new_scratch_path(spark, "facts"),
        build_schema(SILVER_TRIPS_SCHEMA, vendor_sk=BIGINT),
    )
    run_parallel(
        spark,
        lambda: facts.overwrite(
            with_vendor(mart.valid_trips, old_dimension, "vendor_sk")
        ),
        lambda: merge_name_changes(dimension, later_changes),
    )
    return rekey_facts(facts, old_dimension, dimension.read())


def daily_zone_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's valid trips into an empty summary, replaying the last to exercise idempotency."""
    valid_table = Lakehouse.in_scratch(spark).valid_trips
    valid_table.overwrite(
        Mart(spark, data_dir).valid_trips.hint("rebalance", "batch_id")
    )
    trips = valid_table.read()
    summary = IncrementalSummary(spark, new_scratch_path(spark, "summary"))
    batch_ids = sorted(
        row.batch_id for row in trips.select("batch_id").distinct().collect()
    )
    for batch_id in batch_ids + batch_ids[-1:]:
        summary.apply(trips, batch_id)
    return summary.read()


def export_changed_partitions(
    spark: SparkSession, data_dir: str, cutoff_date: date = EXPORT_LOAD_CUTOFF_DATE
) -> DataFrame:
    """Export valid trips loaded before ``cutoff_date`` by trip date, then sync the changed partitions."""
    trips = stage(Mart(spark, data_dir).valid_trips)
    export = Table(
        spark, new_scratch_path(spark, "export"), SILVER_TRIPS_SCHEMA, "trip_date"
    )
    export.overwrite(
        rebalance_by(
            trips.filter(F.col("loaded_at").cast("date") < cutoff_date), "trip_date"
        )
    )
    return layout.export_changed_partitions(trips, export)


def fact_compact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips partitioned by load date, compact them, and compare monthly file counts."""
    uncompacted = Table(
        spark,
        new_scratch_path(spark, "loads"),
        build_schema(SILVER_TRIPS_SCHEMA, load_date=DATE),
        "load_date",
    )
    trips = Mart(spark, data_dir).valid_trips.withColumn(
        "load_date", F.col("loaded_at").cast("date")
    )
    uncompacted.overwrite(rebalance_by(trips, "load_date"))
    compacted = BlueGreenTable(
        spark, new_scratch_path(spark, "compacted"), SILVER_TRIPS_SCHEMA
    )
    layout.compact_by_date(uncompacted, compacted)

    before = layout.summarize_monthly_storage(uncompacted.read()).select(
        "trip_month", F.col("files").alias("files_before")
    )
    after = layout.summarize_monthly_storage(compacted.read())
    return (
        join_one_to_one(after, before, ["trip_month"])
        .withColumn("files_after", F.col("files"))
        .drop("files")
    )


def _seed_vendor_dimension(
    mart: Mart, cutoff_date: date
) -> tuple[BlueGreenTable, DataFrame]:
    """Write the dimension using changes before ``cutoff_date``, and return it with the remaining changes."""
    changes = mart.lookup("vendor_name_changes")
    is_before_cutoff = F.col("change_date") < cutoff_date
    dimension = BlueGreenTable(
        mart.spark,
        new_scratch_path(mart.spark, "dim_vendor"),
        GOLD_SCHEMAS["dim_vendor"],
    )
    dimension.replace(
        dim_vendor(mart.lookup("taxi_vendors"), changes.filter(is_before_cutoff))
    )
    return dimension, changes.filter(~is_before_cutoff)
