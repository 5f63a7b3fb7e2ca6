"""Tests for streaming jobs with out-of-order data and replayed micro-batches."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    PADDING_BYTES,
    bronze,
    make_padded_trips,
    measuring,
    collect_sorted_rows,
    make_trip,
)
from tripmart.operators.versions import MIN_EFFECTIVE_DATE, OPEN_END_DATE
from tripmart.plans.mart import Mart
from tripmart.schemas import RAW_LOOKUP_SCHEMAS, RAW_TRIPS_SCHEMA
from tripmart.sources.records import from_records
from tripmart.sources.scratch import stage
from tripmart.sources.tables import Table
from tripmart.streaming.feed import read_parquet_stream, drain, replay
from tripmart.streaming.rows import FactEnricher, QuarantineRouter, append_to_bronze
from tripmart.streaming.trips import (
    DemandWindowAggregator,
    SilverUpserter,
    SummaryUpdater,
)
from tripmart.streaming.vendors import VendorHistoryUpdater

pytestmark = pytest.mark.slow


def replay_increment(job, df, micro_batch_id):
    """Process a micro-batch twice, as Spark does when a run fails before committing its checkpoint."""
    for _ in range(2):
        job.add(df, micro_batch_id)


def test_bronze_ingests_each_file_exactly_once_after_a_lost_commit(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/bronze", RAW_TRIPS_SCHEMA, "batch_id")

    def run_stream():
        drain(
            append_to_bronze(
                read_parquet_stream(spark, f"{tmp_path}/inbox", RAW_TRIPS_SCHEMA),
                target,
                f"{tmp_path}/progress",
            )
        )

    for batch in (1, 2):
        bronze(spark, make_trip(batch=batch), make_trip(batch=batch)).write.parquet(
            f"{tmp_path}/inbox/{batch}"
        )
        run_stream()
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "progress" / "commits" / commit_file).unlink()
    run_stream()
    assert collect_sorted_rows(target.read().groupBy("batch_id").count()) == [
        ("batch_01", 2),
        ("batch_02", 2),
    ]


def test_bronze_backfill_uses_no_sort_memory(spark, tmp_path):
    target = Table(spark, f"{tmp_path}/bronze", RAW_TRIPS_SCHEMA, "batch_id")
    original_conf = spark.conf.getAll
    df = make_padded_trips(spark, range(50)).union(
        make_padded_trips(spark, range(50), batch=2)
    )
    with measuring(spark) as metrics:
        replay(
            df, lambda stream: append_to_bronze(stream, target, f"{tmp_path}/progress")
        )
    assert metrics.memory == 0
    assert collect_sorted_rows(target.read()) == collect_sorted_rows(df)
    assert spark.conf.getAll == original_conf


def test_late_arriving_earlier_batch_supersedes_the_stored_trip(spark, tmp_path):
    job = SilverUpserter(spark, str(tmp_path))
    replay_increment(
        job,
        bronze(
            spark, make_trip(batch=2), make_trip(batch=2), make_trip(vendor_id=None)
        ),
        0,
    )
    replay_increment(job, bronze(spark, make_trip(batch=1)), 1)
    assert collect_sorted_rows(job.read(), "vendor_id", "batch_id", "copy_count") == [
        (None, "batch_01", 1),
        (1, "batch_01", 3),
    ]


def test_superseded_duplicate_is_retracted_from_the_summary(spark, tmp_path):
    job = SummaryUpdater(spark, str(tmp_path))
    job.add(
        bronze(
            spark,
            make_trip(batch=2, total_amount=math.nan),
            make_trip("2019-02-01 08:00:00", batch=2),
            make_trip(None),
        ),
        0,
    )
    replay_increment(
        job,
        bronze(
            spark,
            make_trip(batch=1),
            make_trip("2019-02-01 08:00:00", passenger_count=0),
        ),
        1,
    )
    assert collect_sorted_rows(job.summary.read()) == [
        (None, 10, 1, 10.0),
        (date(2019, 1, 10), 10, 1, 10.0),
    ]


def test_each_trip_is_counted_once_in_each_of_its_four_sliding_windows(
    spark, awkward_dir, tmp_path
):
    job = DemandWindowAggregator(spark, str(tmp_path), Mart(spark, awkward_dir).zones)
    first_trip = make_trip("2019-02-01 00:00:00")
    second_trip = make_trip("2019-01-31 23:59:59")
    replay_increment(job, bronze(spark, first_trip, first_trip), 0)
    replay_increment(job, bronze(spark, first_trip, second_trip), 1)
    counts = [
        (f"{start:%H:%M}", count)
        for start, count in collect_sorted_rows(
            job.read(), "window_start", "trip_count"
        )
    ]
    assert counts == [
        ("23:00", 1),
        ("23:15", 2),
        ("23:30", 2),
        ("23:45", 2),
        ("00:00", 1),
    ]


def test_replay_splits_rows_into_micro_batches_without_sorting(spark):
    df = make_padded_trips(spark, range(100))
    batch_sizes = []
    with measuring(spark) as metrics:
        replay(
            df,
            lambda stream: stream.writeStream.foreachBatch(
                lambda batch_df, _: batch_sizes.append(len(batch_df.collect()))
            ),
        )
    assert metrics.memory == 0
    assert len(batch_sizes) == 3 and batch_sizes[-1] == 100


def test_routing_and_enrichment_are_idempotent_and_preserve_source_duplicates(
    spark, awkward_dir, tmp_path
):
    mart = Mart(spark, awkward_dir)
    df = bronze(spark, make_trip(), make_trip(), make_trip(fare_amount=-1.0))
    router = QuarantineRouter(spark, f"{tmp_path}/routing")
    enricher = FactEnricher(
        spark,
        f"{tmp_path}/facts",
        mart.dimension("dim_vendor"),
        mart.dimension("dim_taxi_zone"),
    )
    replay_increment(router, df, 0)
    replay_increment(enricher, df, 0)
    assert collect_sorted_rows(router.daily_counts(), "failed_rules", "row_count") == [
        ("", 2),
        ("negative_fare", 1),
    ]
    assert router.quarantine.read().first().quarantine_timestamp is not None
    assert (
        collect_sorted_rows(enricher.read(), "date_key", "vendor_name")
        == [(20190110, "Cab 41")] * 2
    )


def test_enrichment_backfill_uses_no_more_memory_than_a_direct_micro_batch(
    spark, awkward_dir, tmp_path
):
    mart = Mart(spark, awkward_dir)
    df = make_padded_trips(spark, range(100))
    vendors, zones = (
        stage(mart.dimension(name)) for name in ("dim_vendor", "dim_taxi_zone")
    )
    direct_job, backfill_job = (
        FactEnricher(spark, f"{tmp_path}/{name}", vendors, zones)
        for name in ("direct", "replayed")
    )
    with measuring(spark) as direct_metrics:
        direct_job.add(df, 0)
    with measuring(spark) as backfill_metrics:
        replay(df, backfill_job.writer)
    assert backfill_metrics.memory <= direct_metrics.memory
    assert collect_sorted_rows(backfill_job.read()) == collect_sorted_rows(
        direct_job.read()
    )


def test_routing_backfill_uses_no_sort_memory(spark, tmp_path):
    router = QuarantineRouter(spark, str(tmp_path))
    df = make_padded_trips(spark, range(100))
    with measuring(spark) as metrics:
        replay(df.union(bronze(spark, make_trip(fare_amount=-1.0))), router.writer)
    assert metrics.memory == 0
    assert collect_sorted_rows(router.daily_counts(), "failed_rules", "row_count") == [
        ("", 100),
        ("negative_fare", 1),
    ]


def test_late_changes_split_scd2_versions_and_resolve_same_day_ties(spark, tmp_path):
    def make_changes(*records):
        return from_records(
            spark,
            [(1, *record, None) for record in records],
            RAW_LOOKUP_SCHEMAS["vendor_name_changes"],
        )

    job = VendorHistoryUpdater(
        spark,
        str(tmp_path),
        from_records(spark, [(1, "Listed", None)], RAW_LOOKUP_SCHEMAS["taxi_vendors"]),
    )
    job.add(make_changes(("B", "Z", date(2019, 6, 1))), 0)
    late_changes = make_changes(
        ("A", "B", date(2019, 2, 1)),
        (" B ", "C", date(2019, 6, 1)),
        ("X", "A", date(2019, 6, 1)),
    )
    replay_increment(job, late_changes, 1)
    assert collect_sorted_rows(job.versions.read()) == [
        (1, 1, "A", MIN_EFFECTIVE_DATE, date(2019, 1, 31), 0),
        (1, 2, "B", date(2019, 2, 1), date(2019, 5, 31), 0),
        (1, 3, "C", date(2019, 6, 1), OPEN_END_DATE, 1),
    ]


def test_crash_during_commit_preserves_existing_trips(spark, tmp_path):
    job = SilverUpserter(spark, str(tmp_path))
    initial_trips = [make_trip(vendor_id=vendor, batch=2) for vendor in range(50)]
    job.add(bronze(spark, *initial_trips), 0)
    initial_files = set(job.read().inputFiles())
    job.add(bronze(spark, make_trip(vendor_id=7)), 1)
    assert (
        spark.read.parquet(*set(job.read().inputFiles()) - initial_files).count() == 1
    )

    for file in (tmp_path / "trips" / "increment=1").rglob("*.parquet"):
        file.unlink()
    assert set(job.read().inputFiles()) == initial_files
    job.add(bronze(spark, make_trip(vendor_id=7)), 1)
    expected = [
        (vendor, "batch_01", 2) if vendor == 7 else (vendor, "batch_02", 1)
        for vendor in range(50)
    ]
    assert (
        collect_sorted_rows(job.read(), "vendor_id", "batch_id", "copy_count")
        == expected
    )


def test_compaction_preserves_trips_and_allows_replaying_the_last_micro_batch(
    spark, tmp_path
):
    job = SilverUpserter(spark, str(tmp_path))
    job.compact()
    for micro_batch_id in range(5):
        df = bronze(
            spark,
            make_trip(vendor_id=None, batch=9 - micro_batch_id),
            make_trip(None, vendor_id=micro_batch_id),
        )
        job.add(df, micro_batch_id)
        if micro_batch_id >= 2:
            job.compact()
            expected = [(None, f"batch_0{9 - micro_batch_id}", micro_batch_id + 1)]
            expected += [
                (vendor, "batch_01", 1) for vendor in range(micro_batch_id + 1)
            ]
            assert (
                collect_sorted_rows(job.read(), "vendor_id", "batch_id", "copy_count")
                == expected
            )
            assert (
                len({file.split("/period=")[0] for file in job.read().inputFiles()})
                == 2
            )
    job.add(df, micro_batch_id)
    assert (
        collect_sorted_rows(job.read(), "vendor_id", "batch_id", "copy_count")
        == expected
    )


def test_stream_cleans_up_staging_directories(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_dir.glob("stage-*"))
    replay(
        bronze(spark, make_trip(), make_trip(vendor_id=2)),
        SummaryUpdater(spark, str(tmp_path)).writer,
        increments=1,
    )
    assert set(checkpoint_dir.glob("stage-*")) == initial_dirs


@pytest.mark.usefixtures("nothing_is_small")
def test_unique_trips_are_written_and_read_without_a_shuffle(spark, tmp_path):
    job = SilverUpserter(spark, str(tmp_path))
    micro_batches = make_padded_trips(spark, range(1000), batch=2), make_padded_trips(
        spark, range(990, 2000)
    )
    with measuring(spark) as metrics:
        for micro_batch_id, df in enumerate(micro_batches):
            job.add(df, micro_batch_id)
        trips = stage(job.read())
    assert metrics.shuffled < 250 * PADDING_BYTES
    expected = [("batch_01", 1, 1000), ("batch_01", 2, 10), ("batch_02", 1, 990)]
    assert (
        collect_sorted_rows(trips.groupBy("batch_id", "copy_count").count()) == expected
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_summary_is_recomputed_without_shuffling_stored_trips(spark, tmp_path):
    job = SummaryUpdater(spark, str(tmp_path))
    micro_batches = make_padded_trips(spark, range(1000), batch=2), make_padded_trips(
        spark, range(990, 2000)
    )
    with measuring(spark) as metrics:
        for micro_batch_id, df in enumerate(micro_batches):
            job.add(df, micro_batch_id)
    assert metrics.shuffled < 250 * PADDING_BYTES
    assert collect_sorted_rows(job.summary.read()) == [
        (date(2019, 1, 10), 10, 2000, 20000.0)
    ]
