"""Backfill each streaming job from a directory of source tables and return its output.

Rows arrive in several micro-batches, and the query restarts from its checkpoint between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.parallel import parallel_map
from tripmart.plans.mart import Mart
from tripmart.schemas import RAW_TRIPS_SCHEMA
from tripmart.sources.scratch import new_scratch_path, stage
from tripmart.sources.tables import Table
from tripmart.streaming.feed import replay
from tripmart.streaming.rows import (
    FactEnricher,
    QuarantineRouter,
    append_to_bronze,
    summarize_files,
)
from tripmart.streaming.trips import (
    DemandWindowAggregator,
    SilverUpserter,
    SummaryUpdater,
)
from tripmart.streaming.vendors import VendorHistoryUpdater


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming rows to bronze exactly once and return a summary per source file."""
    root = new_scratch_path(spark, "bronze_stream")
    bronze_table = Table(spark, f"{root}/trips", RAW_TRIPS_SCHEMA, "batch_id")
    replay(
        Mart(spark, data_dir).raw_trips,
        lambda stream_df: append_to_bronze(stream_df, bronze_table, f"{root}/progress"),
    )
    return summarize_files(bronze_table.read_or_empty())


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming rows into silver and return the deduplicated trips with their copy counts."""
    job = SilverUpserter(spark, new_scratch_path(spark, "silver_stream"))
    replay(Mart(spark, data_dir).raw_trips, job.writer)
    return job.read()


def stream_quarantine_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming rows to the good or quarantine table and count them by load date and failed rules."""
    job = QuarantineRouter(spark, new_scratch_path(spark, "routing_stream"))
    replay(Mart(spark, data_dir).raw_trips, job.writer)
    return job.daily_counts()


def stream_fact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid incoming rows with their date key, vendor version and zone keys."""
    mart = Mart(spark, data_dir)
    vendors_df, zones_df = parallel_map(
        spark, lambda name: stage(mart.dimension(name)), ["dim_vendor", "dim_taxi_zone"]
    )
    job = FactEnricher(
        spark, new_scratch_path(spark, "fact_stream"), vendors_df, zones_df
    )
    replay(mart.raw_trips, job.writer)
    return job.read()


def stream_daily_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate valid trip counts and revenue per day and pickup location."""
    job = SummaryUpdater(spark, new_scratch_path(spark, "summary_stream"))
    replay(Mart(spark, data_dir).raw_trips, job.writer)
    return job.summary.read()


def stream_borough_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct pickups per borough over a one-hour window that slides every 15 minutes."""
    mart = Mart(spark, data_dir)
    job = DemandWindowAggregator(
        spark, new_scratch_path(spark, "demand_stream"), stage(mart.zones)
    )
    replay(mart.raw_trips, job.writer)
    return job.read()


def stream_vendor_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 vendor history from name changes that arrive out of order."""
    mart = Mart(spark, data_dir)
    job = VendorHistoryUpdater(
        spark,
        new_scratch_path(spark, "vendor_stream"),
        stage(mart.lookup("taxi_vendors")),
    )
    job.open()
    replay(mart.source("vendor_name_changes"), job.writer)
    return job.versions.read()
