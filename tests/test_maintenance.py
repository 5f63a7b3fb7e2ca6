"""Tests that maintenance jobs match a full rebuild, minimize rewrites and shuffles, and are idempotent."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    PADDING_BYTES,
    assert_same_rows,
    bronze,
    make_padded_trips,
    measuring,
    collect_sorted_rows,
    make_trip,
)
from tripmart.jobs import gold, validation
from tripmart.jobs.inventory import count_batches
from tripmart.jobs.lakehouse import StarSchema
from tripmart.jobs.silver import build_silver
from tripmart.maintenance.deliveries import merge_batch, replace_batch, roll_back_batch
from tripmart.maintenance.layout import compact_by_date, export_changed_partitions
from tripmart.maintenance.quarantine import release_quarantine
from tripmart.maintenance.summary import IncrementalSummary
from tripmart.maintenance.vendors import merge_name_changes, rekey_facts
from tripmart.plans.dimensions import dim_vendor
from tripmart.plans.enrich import with_vendor
from tripmart.plans.mart import Mart
from tripmart.plans.rules import RowRules
from tripmart.plans.silver import clean_trips, trip_copies
from tripmart.schemas import (
    BIGINT,
    GOLD_SCHEMAS,
    RAW_LOOKUP_SCHEMAS,
    SILVER_TRIPS_SCHEMA,
    build_schema,
)
from tripmart.sources.records import from_records
from tripmart.sources.releases import BlueGreenTable
from tripmart.sources.tables import DatePartitionedTable, Table

pytestmark = pytest.mark.slow

JANUARY, FEBRUARY, MARCH = (f"2019-0{month}-10 08:00:00" for month in (1, 2, 3))


@pytest.fixture
def validated_star(spark, lake, awkward_dir) -> StarSchema:
    """Validate batch 1 (one valid and one invalid trip) and batch 2 (an invalid duplicate of the valid trip)."""
    bronze_df = bronze(
        spark,
        make_trip(JANUARY),
        make_trip(FEBRUARY, fare_amount=-1.0),
        make_trip(JANUARY, batch=2, passenger_count=0),
    )
    lake.bronze_trips.overwrite(bronze_df)
    lake.silver_trips.overwrite(clean_trips(bronze_df))
    star = StarSchema(spark, f"{lake.root}/star")
    gold.write_dimensions(star, Mart(spark, awkward_dir).dimension)
    results = validation.validate_batches(lake, star, ["batch_01", "batch_02"])
    assert [result.decision for result in results] == ["GO", "STOP_EMPTY"]
    return star


def layer_counts(lake):
    return collect_sorted_rows(count_batches(lake).drop("good_revenue"))


def test_merging_earlier_batch_replaces_duplicate_without_rewriting_other_partitions(
    spark, lake
):
    bronze_df = bronze(
        spark,
        make_trip(JANUARY, batch=2),
        make_trip(MARCH, batch=2),
        make_trip(MARCH),
        make_trip(MARCH),
    )
    silver = lake.silver_trips
    assert merge_batch(silver, bronze_df, "batch_02") == (
        "batch_02",
        2,
        2,
        0,
        0,
        2,
        20.0,
    )
    january_files = {
        path for path in silver.read().inputFiles() if "2019-01-01" in path
    }
    assert merge_batch(silver, bronze_df, "batch_01") == (
        "batch_01",
        2,
        0,
        1,
        1,
        2,
        20.0,
    )
    assert merge_batch(silver, bronze_df, "batch_01") == (
        "batch_01",
        2,
        0,
        0,
        2,
        2,
        20.0,
    )
    assert collect_sorted_rows(silver.read()) == collect_sorted_rows(
        clean_trips(bronze_df)
    )
    assert january_files and january_files < set(silver.read().inputFiles())


def test_merge_appends_new_trips_and_skips_duplicates_without_rewriting_partition(
    spark, lake
):
    bronze_df = bronze(
        spark,
        make_trip(JANUARY),
        make_trip(JANUARY, batch=2),
        make_trip(JANUARY, batch=2, vendor_id=2),
    )
    merge_batch(lake.silver_trips, bronze_df, "batch_01")
    files_before = set(lake.silver_trips.read().inputFiles())
    assert merge_batch(lake.silver_trips, bronze_df, "batch_02") == (
        "batch_02",
        2,
        1,
        0,
        1,
        2,
        20.0,
    )
    assert files_before < set(lake.silver_trips.read().inputFiles())


@pytest.mark.usefixtures("nothing_is_small")
def test_large_merge_shuffles_only_duplicate_trips(spark, lake):
    bronze_df = make_padded_trips(spark, range(1000), batch=2).union(
        make_padded_trips(spark, range(990, 2000))
    )
    merge_batch(lake.silver_trips, bronze_df, "batch_02")
    with measuring(spark) as metrics:
        assert merge_batch(lake.silver_trips, bronze_df, "batch_01") == (
            "batch_01",
            1010,
            1000,
            10,
            0,
            2000,
            20000.0,
        )
    assert metrics.shuffled < 250 * PADDING_BYTES
    assert collect_sorted_rows(lake.silver_trips.read()) == collect_sorted_rows(
        clean_trips(bronze_df)
    )


def test_replace_batch_clears_its_quarantine_and_promotes_duplicates(
    spark, lake, validated_star
):
    assert (
        replace_batch(
            lake, validated_star, "batch_01", bronze(spark, make_trip(FEBRUARY))
        ).bad_rows
        == 0
    )
    assert layer_counts(lake) == [
        ("batch_01", 1, 1, 0, 1, 20),
        ("batch_02", 1, 1, 1, 0, 10),
    ]


@pytest.mark.usefixtures("validated_star")
def test_rollback_updates_every_layer_and_is_idempotent(lake):
    report_df = roll_back_batch(lake, "batch_01")
    assert collect_sorted_rows(report_df, "outcome", "new_batch_id") == [
        ("REMOVED", None),
        ("REPLACED", "batch_02"),
    ]
    expected = [("batch_01", 0, 0, 0, 0, 10), ("batch_02", 1, 1, 1, 0, 10)]
    assert layer_counts(lake) == expected
    assert roll_back_batch(lake, "batch_01").isEmpty()
    assert layer_counts(lake) == expected


def test_retrying_interrupted_quarantine_release_creates_no_duplicates(spark, lake):
    long_trip = make_trip(JANUARY, trip_distance=300.0)
    long_zero_passenger_trip = make_trip(
        MARCH, batch=2, trip_distance=300.0, passenger_count=0
    )
    trips_df = trip_copies(bronze(spark, long_trip, long_zero_passenger_trip))
    for _ in range(2):
        # Restore the quarantine to simulate a run that failed after its first write.
        validation.write_quarantine(lake, trips_df, ["batch_01", "batch_02"])
        release_quarantine(lake, RowRules(max_distance=300))
    assert collect_sorted_rows(
        release_quarantine(lake, RowRules(max_distance=300)), "outcome"
    ) == [("HELD",)]
    assert collect_sorted_rows(lake.valid_trips.read(), "batch_id") == [("batch_01",)]
    assert collect_sorted_rows(lake.quarantine.read(), "batch_id", "failed_rules") == [
        ("batch_02", "zero_passengers")
    ]


def test_late_arriving_vendor_rename_rekeys_only_facts_from_effective_date(
    spark, tmp_path
):
    vendors_df = from_records(
        spark, [(1, "A", None), (2, "B", None)], RAW_LOOKUP_SCHEMAS["taxi_vendors"]
    )
    changes_df = from_records(
        spark,
        [(1, "A", "C", date(2019, 3, 10), None)],
        RAW_LOOKUP_SCHEMAS["vendor_name_changes"],
    )
    original_dim_df = dim_vendor(vendors_df, changes_df.filter("false"))
    dim_table = BlueGreenTable(
        spark, f"{tmp_path}/dimension", GOLD_SCHEMAS["dim_vendor"]
    )
    dim_table.replace(original_dim_df)
    fact_table = DatePartitionedTable(
        spark, f"{tmp_path}/facts", build_schema(SILVER_TRIPS_SCHEMA, vendor_sk=BIGINT)
    )
    trips_df = trip_copies(
        bronze(
            spark,
            make_trip(JANUARY),
            make_trip(MARCH),
            make_trip(MARCH, vendor_id=2),
            make_trip(None),
        )
    )
    fact_table.overwrite(with_vendor(trips_df, original_dim_df, "vendor_sk"))

    for expected_actions in (("CLOSED", "KEPT", "INSERTED"), ("KEPT", "KEPT", "KEPT")):
        merged_rows = collect_sorted_rows(
            merge_name_changes(dim_table, changes_df),
            "vendor_sk",
            "vendor_name",
            "merge_action",
        )
        assert merged_rows == list(zip((1, 2, 3), "ABC", expected_actions))
    assert collect_sorted_rows(
        rekey_facts(fact_table, original_dim_df, dim_table.read()),
        "old_vendor_name",
        "new_vendor_name",
    ) == [("A", "C")]
    assert collect_sorted_rows(fact_table.read()) == collect_sorted_rows(
        with_vendor(trips_df, dim_table.read(), "vendor_sk")
    )
    assert rekey_facts(fact_table, original_dim_df, dim_table.read()).isEmpty()


def test_incremental_summary_applies_each_batch_once(spark, tmp_path):
    trips_df = trip_copies(
        bronze(spark, make_trip(None), make_trip(None, batch=2, vendor_id=2))
    )
    summary = IncrementalSummary(spark, str(tmp_path))
    assert [
        summary.apply(trips_df, batch_id)
        for batch_id in ("batch_02", "batch_01", "batch_02")
    ] == [True, True, False]
    assert collect_sorted_rows(summary.read()) == [(None, 10, 2, 20.0, 2, "batch_02")]


def test_incremental_export_rewrites_only_changed_partitions(spark, tmp_path):
    export_table = Table(spark, f"{tmp_path}/export", SILVER_TRIPS_SCHEMA, "trip_date")
    export_table.overwrite(
        trip_copies(
            bronze(spark, make_trip(JANUARY), make_trip(FEBRUARY), make_trip(MARCH))
        )
    )
    files_before = set(export_table.read().inputFiles())
    source_df = trip_copies(
        bronze(
            spark,
            make_trip(None),
            make_trip(JANUARY),
            make_trip(FEBRUARY, tip_amount=2.0),
        )
    )
    assert collect_sorted_rows(export_changed_partitions(source_df, export_table)) == [
        (None, 0, 1, "NEW"),
        (date(2019, 1, 10), 1, 1, "UNCHANGED"),
        (date(2019, 2, 10), 1, 1, "REWRITTEN"),
        (date(2019, 3, 10), 1, 0, "REMOVED"),
    ]
    assert collect_sorted_rows(export_table.read()) == collect_sorted_rows(source_df)
    assert [
        "2019-01-10" in path
        for path in files_before & set(export_table.read().inputFiles())
    ] == [True]


def test_compacted_file_date_ranges_overlap_only_at_boundaries(spark, tmp_path):
    skewed_trips = [make_trip(FEBRUARY, vendor_id=vendor) for vendor in range(300)]
    daily_trips = [
        make_trip(str(datetime(2019, month, day)))
        for month in (1, 2, 3)
        for day in range(1, 29)
    ]
    fragmented_table = Table(spark, f"{tmp_path}/loads", SILVER_TRIPS_SCHEMA)
    fragmented_table.overwrite(
        trip_copies(bronze(spark, *skewed_trips, *daily_trips)).repartition(12)
    )
    compacted_table = BlueGreenTable(
        spark, f"{tmp_path}/compacted", SILVER_TRIPS_SCHEMA
    )
    compact_by_date(fragmented_table, compacted_table, target_file_bytes=20_000)

    file_stats_df = (
        compacted_table.read()
        .groupBy("_metadata.file_path")
        .agg(F.min("trip_date"), F.max("trip_date"))
    )
    date_ranges = collect_sorted_rows(file_stats_df.drop("file_path"))
    assert 3 <= len(date_ranges) < 12
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(date_ranges, date_ranges[1:])
    )
    assert_same_rows(
        collect_sorted_rows(compacted_table.read()),
        collect_sorted_rows(fragmented_table.read()),
    )


def test_build_silver_does_not_shuffle_unique_trips(spark, lake):
    bronze_df = make_padded_trips(spark, range(1000), batch=2).union(
        make_padded_trips(spark, range(990, 2000))
    )
    bronze_df = bronze_df.union(bronze(spark, *[make_trip(None, vendor_id=None)] * 2))
    with measuring(spark) as metrics:
        build_silver(lake, bronze_df, {})
    assert metrics.shuffled < 250 * PADDING_BYTES
    assert collect_sorted_rows(lake.silver_trips.read()) == collect_sorted_rows(
        clean_trips(bronze_df)
    )


def test_replace_batch_does_not_shuffle_unique_trips(spark, lake, validated_star):
    bronze_df = make_padded_trips(spark, range(2000))
    with measuring(spark) as metrics:
        replace_batch(lake, validated_star, "batch_01", bronze_df)
    assert metrics.shuffled < 250 * PADDING_BYTES
    assert layer_counts(lake) == [
        ("batch_01", 2000, 2000, 0, 2000, 20),
        ("batch_02", 1, 0, 0, 0, 10),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_rollback_does_not_shuffle_trips_from_other_batches(spark, lake):
    bronze_df = make_padded_trips(spark, range(1000), batch=2).union(
        make_padded_trips(spark, range(990, 2000))
    )
    lake.bronze_trips.overwrite(bronze_df)
    build_silver(lake, bronze_df, {})
    with measuring(spark) as metrics:
        outcomes = collect_sorted_rows(
            roll_back_batch(lake, "batch_01"), "outcome", "new_batch_id"
        )
    assert metrics.shuffled < 250 * PADDING_BYTES
    assert outcomes == [("REMOVED", None)] * 1000 + [("REPLACED", "batch_02")] * 10
