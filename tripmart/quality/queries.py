"""Data quality checks and audits over a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.times import utc_now
from tripmart.plans.enrich import with_zone
from tripmart.plans.facts import with_dimension_keys, with_date_and_vendor_keys
from tripmart.plans.mart import Mart
from tripmart.plans.rules import STANDARD_RULES
from tripmart.quality import audits, deliveries, outliers, profiles, vendors
from tripmart.quality.lookups import diff_lookup_snapshots
from tripmart.quality.quarantine import count_trips_by_validity, summarize_quarantine
from tripmart.quality.results import CHECK_RESULT_SCHEMA, summarize_results
from tripmart.quality.sql_checks import EXAMPLE_CHECKS, run_sql_checks
from tripmart.quality.suite import STANDARD_SUITE, CheckedTables, find_duplicate_groups
from tripmart.schemas import SOURCE_TRIP_SCHEMA, TRIP_KEY
from tripmart.sources.csv_files import parse_csv_lines
from tripmart.sources.records import from_records
from tripmart.sources.scratch import stage


def dq_run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten standard checks on every batch, including batches with only previously loaded trips."""
    mart = Mart(spark, data_dir)
    tables = CheckedTables(
        mart.silver_trips,
        with_dimension_keys(mart.silver_trips, mart.dimension),
        mart.vendor_versions,
    )
    return STANDARD_SUITE.results(tables, mart.raw_trips.select("batch_id").distinct())


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the standard checks per batch, with pass/fail counts and the names of failed checks."""
    return summarize_results(dq_run_suite(spark, data_dir))


def dq_custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example SQL checks, two of which intentionally error."""
    mart = Mart(spark, data_dir)
    tables = {
        "raw_trips": mart.raw_trips,
        "trips": stage(mart.silver_trips),
        "taxi_zones": mart.source("taxi_zones"),
    }
    return from_records(
        spark, run_sql_checks(spark, EXAMPLE_CHECKS, tables), CHECK_RESULT_SCHEMA
    )


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of fact rows with the same date, vendor version and pickup zone, as a coarse duplicate check."""
    mart = Mart(spark, data_dir)
    keyed_trips = with_date_and_vendor_keys(
        mart.lean_silver_trips, mart.dimension("dim_vendor")
    )
    facts = with_zone(keyed_trips, mart.dimension("dim_taxi_zone"), "pickup")
    return find_duplicate_groups(facts, ["date_key", "vendor_sk", "pickup_zone_sk"])


def dq_failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that fail each row-level check, including null-key trips, which are not quarantined."""
    mart = Mart(spark, data_dir)
    failures = STANDARD_SUITE.failing_facts(
        with_date_and_vendor_keys(mart.silver_trips, mart.dimension("dim_vendor"))
    )
    return failures.select("batch_id", "test_name", *TRIP_KEY, "source_file")


def quarantine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid trips per batch, with the invalid percentage (null if the batch has no trips)."""
    mart = Mart(spark, data_dir)
    counts = count_trips_by_validity(mart.silver_trips, STANDARD_RULES)
    batches = mart.raw_trips.select("batch_id").distinct()
    return batches.join(counts, "batch_id", "left").fillna(
        0, ["total_rows", "bad_rows", "good_rows"]
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined trips per batch, in total and by violated rule."""
    return summarize_quarantine(
        STANDARD_RULES.quarantined(Mart(spark, data_dir).silver_trips, utc_now())
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV values that would fail a strict cast, per batch and column."""
    lines = Mart(spark, data_dir).source("trip_file_lines")
    return deliveries.count_cast_failures(
        parse_csv_lines(lines, SOURCE_TRIP_SCHEMA.names)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, legacy, unknown and duplicate columns and malformed lines per CSV file."""
    return deliveries.detect_schema_drift(
        Mart(spark, data_dir).source("trip_file_lines")
    )


def legacy_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per batch where each legacy column is used as a fallback or conflicts with the current column."""
    return audits.audit_legacy_columns(Mart(spark, data_dir).raw_trips)


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw rows per batch whose total differs from the sum of their charges, and the size of the mismatch."""
    return audits.audit_total_amounts(Mart(spark, data_dir).raw_trips)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts per source file across duplicate, quarantined and published trips."""
    mart = Mart(spark, data_dir)
    return audits.reconcile_layers(mart.raw_trips, mart.silver_trips)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in published trips with no lookup match; these trips are excluded from reports."""
    mart = Mart(spark, data_dir)
    lookups = {name: mart.source(name) for name, _ in audits.FOREIGN_KEYS.values()}
    return audits.find_orphan_keys(mart.lean_valid_trips, lookups)


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips ingested more than once and flag those whose duplicates conflict."""
    return audits.find_duplicate_trips(Mart(spark, data_dir).trip_copies)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between trip and ingestion for each batch."""
    return audits.summarize_late_arrivals(Mart(spark, data_dir).silver_trips)


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch's raw measure columns with counts, min, max and mean."""
    return profiles.profile_measures(Mart(spark, data_dir).raw_trips)


def batch_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's trip distribution from the previous batch."""
    return profiles.compute_distribution_drift(Mart(spark, data_dir).silver_trips)


def vendor_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name changes that have an unknown vendor, lack a date, are out of sequence or are no-ops."""
    mart = Mart(spark, data_dir)
    return vendors.audit_name_changes(
        mart.lookup("vendor_name_changes"), mart.source("taxi_vendors")
    )


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vendors by invalid trips, with their duplicate counts and longest gap between loads."""
    mart = Mart(spark, data_dir)
    return vendors.build_vendor_scorecard(
        mart.raw_trips, mart.lean_silver_trips, mart.vendor_versions
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published trips whose fare exceeds three times the route median."""
    return outliers.find_fare_outliers(Mart(spark, data_dir).lean_valid_trips)


def near_duplicate_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips resent with timestamps up to a minute apart.

    Only trip keys are compared, so it does not matter which record deduplication retains.
    """
    return outliers.find_near_duplicates(Mart(spark, data_dir).trip_copies)


def lookup_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records added, removed or changed in the next lookup snapshot, with their published trip counts."""
    mart = Mart(spark, data_dir)
    return diff_lookup_snapshots(
        mart.raw_lookups, mart.next_lookups, mart.lean_valid_trips
    )
