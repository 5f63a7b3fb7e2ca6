"""Tests for batch jobs: reruns, rejected batches, strict ingestion, exports and warehouse loads."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from threading import Semaphore

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tripmart.jobs import gold, layers, queries
from tripmart.jobs.batch import BatchJob
from tripmart.jobs.bootstrap import build_published_star
from tripmart.jobs.bronze import ingest_trips
from tripmart.jobs.drill import InjectedFailure, inject_failure_after
from tripmart.jobs.export import export_gold, read_tables, summarize_export
from tripmart.jobs.inventory import count_batches
from tripmart.jobs.lakehouse import StarSchema
from tripmart.jobs.silver import merge_delivery
from tripmart.jobs.validation import BatchStopped
from tripmart.jobs.warehouse import Warehouse
from tripmart.parallel import parallel_map
from tripmart.plans.mart import Mart
from tripmart.plans.rules import STANDARD_RULES
from tripmart.plans.silver import clean_trips, trip_copies
from tripmart.quality.deliveries import CastFailureError
from tripmart.quality.suite import Suite
from tripmart.schemas import GOLD_SCHEMAS
from tripmart.sources.landing import land_lookup_files
from tripmart.sources.scratch import stage

pytestmark = pytest.mark.slow


def write_trips_csv(folder: Path, *trips: tuple[int, object], month: int = 1) -> str:
    """Write synthetic (pickup hour, fare) trips to a CSV file in a new folder and return the folder path."""
    folder.mkdir()
    lines = (
        f"1,2019-{month:02}-05 {hour:02}:00:00,10,{fare},{fare}\n"
        for hour, fare in trips
    )
    header = "VENDOR_ID,PICKUP_DATETIME,PU_LOCATION_ID,FARE_AMOUNT,TOTAL_AMOUNT\n"
    (folder / "trips.csv").write_text(header + "".join(lines))
    return str(folder)


def served(job: BatchJob) -> list[tuple]:
    """Return each warehouse fare with its time block, which is wrong if facts and dimensions are out of sync."""
    joined_df = job.warehouse.read("fact_trips").join(
        job.warehouse.read("dim_time_block"), "time_block_sk"
    )
    return collect_sorted_rows(joined_df, "fare_amount", "time_block")


@pytest.fixture
def job(spark, lake, awkward_dir, tmp_path) -> BatchJob:
    """Return a job that has published an initial batch containing one valid and one invalid trip."""
    land_lookup_files(
        spark, Mart(spark, awkward_dir).raw_lookups, f"{tmp_path}/lookups"
    )
    job = BatchJob.beside(lake)
    job.process(
        "first",
        write_trips_csv(tmp_path / "first", (19, 5), (20, -5)),
        f"{tmp_path}/lookups",
    )
    return job


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    return build_published_star(Mart(spark, awkward_dir))


def test_reingestion_overwrites_batch_and_preserves_load_timestamp(lake, tmp_path):
    ingest_trips(lake, {"b": write_trips_csv(tmp_path / "one", (8, 5), (9, 6))})
    (loaded_at,) = {row.loaded_at for row in lake.bronze_trips.read().collect()}
    ingest_trips(lake, {"b": write_trips_csv(tmp_path / "two", (8, 7))})
    bronze_rows = collect_sorted_rows(
        lake.bronze_trips.read_merged(), "fare_amount", "loaded_at", "source_path"
    )
    assert bronze_rows == [("7", loaded_at, f"file:{tmp_path}/two/trips.csv")]


def test_strict_ingestion_raises_on_cast_failure(lake, tmp_path):
    with pytest.raises(CastFailureError, match="1 in fare_amount of b, such as 'free'"):
        ingest_trips(
            lake,
            {"b": write_trips_csv(tmp_path / "bad", (8, 5), (9, "free"))},
            strict=True,
        )
    assert not lake.bronze_trips.exists()
    ingest_trips(
        lake, {"b": write_trips_csv(tmp_path / "good", (8, " 5 "))}, strict=True
    )
    assert lake.bronze_trips.read().count() == 1


def test_rejected_batches_are_logged_but_not_published(job, tmp_path):
    with pytest.raises(BatchStopped, match="STOP_ERROR"):
        broken_suite = Suite(
            sql_checks={"broken": "SELECT count(no_such_column) FROM facts"}
        )
        replace(job, suite=broken_suite).process(
            "unchecked", write_trips_csv(tmp_path / "unchecked", (10, 6))
        )
    assert served(job) == [(5.0, "NIGHT")]

    backlog = {
        "later": write_trips_csv(tmp_path / "later", (13, 7)),
        "all bad": write_trips_csv(tmp_path / "bad", (6, -1)),
    }
    results = [
        (result.decision, result.failed_checks) for result in job.catch_up(backlog)
    ]
    assert results == [("STOP_ALL_BAD", "fact_trips_no_negative_fares"), ("GO", "")]
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]
    assert collect_sorted_rows(
        count_batches(job.lake), "batch_id", "quarantined_rows", "good_rows", "log_rows"
    ) == [
        ("all bad", 1, 0, 10),
        ("first", 1, 1, 10),
        ("later", 0, 1, 10),
        ("unchecked", 0, 0, 11),
    ]


def test_quality_check_error_preserves_published_data(job, tmp_path):
    broken_job = replace(
        job, suite=Suite(sql_checks={"mistyped": "SELEKT 0"}), backdate=True
    )
    with pytest.raises(BatchStopped, match="STOP_ERROR"):
        broken_job.release_gold("first")
    job.process("second", write_trips_csv(tmp_path / "second", (13, 7)))
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]
    assert collect_sorted_rows(job.lake.quarantine.read(), "batch_id") == [("first",)]

    assert (
        broken_job.catch_up({"rival": write_trips_csv(tmp_path / "rival", (13, 9))})[
            0
        ].decision
        == "STOP_ERROR"
    )
    replace(job, backdate=True).process(
        "earlier", write_trips_csv(tmp_path / "earlier", (19, 6))
    )
    assert served(job) == [(6.0, "NIGHT"), (7.0, "AFTERNOON")]


def test_incremental_load_skips_unaffected_partitions_and_matches_full_rebuild(
    spark, job, awkward_dir, tmp_path
):
    lake = job.lake

    def assert_matches_full_rebuild() -> None:
        rebuilt_star = StarSchema(spark, f"{tmp_path}/rebuilt")
        gold.write_dimensions(rebuilt_star, gold.build_silver_dimensions(lake))
        gold.write_facts(
            rebuilt_star,
            STANDARD_RULES.passing(clean_trips(lake.bronze_trips.read_merged())),
        )
        assert all(
            collect_sorted_rows(job.warehouse.read(name))
            == collect_sorted_rows(rebuilt_star.read(name))
            for name in GOLD_SCHEMAS
        )

    # Remove January's valid trip to detect reprocessing: reconciling would restore it, and rekeying would drop its fact.
    january_df = stage(lake.valid_trips.read())
    lake.valid_trips.empty_partition("first")
    job.catch_up(
        {
            f"month {n}": write_trips_csv(tmp_path / str(n), (19, n), (20, -n), month=n)
            for n in (2, 3)
        }
    )
    assert collect_sorted_rows(lake.valid_trips.read(), "batch_id") == [
        ("month 2",),
        ("month 3",),
    ]
    assert_matches_full_rebuild()
    facts_df = lake.star().read("fact_trips")
    assert len(facts_df.inputFiles()) == 3 and all(
        "/period=2019-0" in path for path in facts_df.inputFiles()
    )
    lake.valid_trips.append(january_df)

    land_lookup_files(spark, Mart(spark, awkward_dir).next_lookups, f"{tmp_path}/next")
    late_batch_dir = write_trips_csv(tmp_path / "late", (19, -8), (20, 8), month=2)
    replace(job, backdate=True).catch_up(
        {"month 1": late_batch_dir}, {"month 1": f"{tmp_path}/next"}
    )
    assert served(job) == [(3.0, "NIGHT"), (5.0, "NIGHT"), (8.0, "NIGHT")]
    assert set(
        collect_sorted_rows(lake.bronze_lookup("taxi_zones").read(), "batch_id")
    ) == {("month 1",)}
    assert_matches_full_rebuild()


def test_new_dimensions_are_staged_during_trip_cleaning_but_not_published(
    spark, job, awkward_dir, tmp_path
):
    land_lookup_files(spark, Mart(spark, awkward_dir).next_lookups, f"{tmp_path}/next")
    published_zones = collect_sorted_rows(job.lake.star().read("dim_taxi_zone"))
    with pytest.raises(InjectedFailure):
        inject_failure_after(job, "cleaned").process(
            "earlier",
            write_trips_csv(tmp_path / "earlier", (13, 7)),
            f"{tmp_path}/next",
        )
    assert collect_sorted_rows(job.lake.star().read("dim_taxi_zone")) == published_zones
    staged_zones = collect_sorted_rows(
        StarSchema(spark, job.lake.gold.idle()).read("dim_taxi_zone")
    )
    assert (
        staged_zones
        == collect_sorted_rows(gold.build_silver_dimensions(job.lake)("dim_taxi_zone"))
        != published_zones
    )


def test_next_batch_is_parsed_but_not_merged_during_validation(
    job, tmp_path, monkeypatch
):
    parse_semaphore, snapshots = Semaphore(0), []

    def parse_and_signal(df):
        parse_semaphore.release()
        return trip_copies(df)

    def record_snapshot(step):
        if step == "validated":
            both_parsed = all(parse_semaphore.acquire(timeout=120) for _ in range(2))
            snapshots.append(
                (
                    both_parsed,
                    collect_sorted_rows(job.lake.silver_trips.read(), "batch_id"),
                )
            )

    monkeypatch.setattr("tripmart.jobs.silver.trip_copies", parse_and_signal)
    backlog = {
        "second": write_trips_csv(tmp_path / "second", (13, 7)),
        "third": write_trips_csv(tmp_path / "third", (13, 8), (14, -1)),
    }
    results = replace(job, on_step=record_snapshot).catch_up(backlog)
    assert snapshots == [(True, [("first",), ("first",), ("second",)])]
    assert [(result.decision, result.total_rows) for result in results] == [
        ("GO", 1),
        ("STOP_ALL_BAD", 1),
    ]
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]


def test_lookup_refresh_aborts_on_check_error_and_is_idempotent(
    spark, job, awkward_dir, tmp_path
):
    land_lookup_files(spark, Mart(spark, awkward_dir).next_lookups, f"{tmp_path}/next")
    ((fact_sk, zone_sk),) = collect_sorted_rows(
        job.warehouse.read("fact_trips"), "trip_fact_sk", "pickup_zone_sk"
    )
    with pytest.raises(BatchStopped, match="STOP_ERROR"):
        replace(job, suite=Suite(sql_checks={"mistyped": "SELEKT 0"})).refresh_lookups(
            f"{tmp_path}/next"
        )
    assert job.warehouse.count() == 1
    for _ in range(2):
        job.refresh_lookups(f"{tmp_path}/next")
        assert collect_sorted_rows(
            job.warehouse.read("fact_trips"), "trip_fact_sk", "pickup_zone_sk"
        ) == [(fact_sk, zone_sk + 1)]

    count_query = "SELECT (SELECT count(*) FROM trips), (SELECT count(*) FROM bronze_trips), count(*) FROM gold_dq_log"
    assert collect_sorted_rows(
        layers.run_sql(job.lake, count_query, "silver").toDF("a", "b", "c")
    ) == [(2, 2, 41)]


def test_readers_see_previous_release_after_interrupted_run(job, tmp_path):
    batch_dir = write_trips_csv(tmp_path / "second", (13, 7))
    with pytest.raises(InjectedFailure):
        inject_failure_after(job, "loaded dim_time_block").process("second", batch_dir)
    assert served(job) == [(5.0, "NIGHT")]
    job.process("second", batch_dir)
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]


def test_rerun_restores_silver_partition_lost_in_crash(job, tmp_path):
    batch_dir = write_trips_csv(tmp_path / "second", (13, 7))
    with pytest.raises(InjectedFailure):
        inject_failure_after(job, "ingested").process("second", batch_dir)
    silver = job.lake.silver_trips
    silver.replace_periods(
        silver.read().filter("false"), including=silver.periods_of(silver.read())
    )
    job.process("second", batch_dir)
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]


def test_rerun_reuses_silver_files_from_interrupted_run(job, tmp_path):
    batch_dir = write_trips_csv(tmp_path / "second", (13, 7), (14, -7))
    with pytest.raises(InjectedFailure):
        inject_failure_after(job, "cleaned").process("second", batch_dir)
    files_before = set(job.lake.silver_trips.read().inputFiles())
    assert job.process("second", batch_dir).bad_rows == 1
    assert set(job.lake.silver_trips.read().inputFiles()) == files_before
    assert served(job) == [(5.0, "NIGHT"), (7.0, "AFTERNOON")]


def test_completed_merge_reruns_when_batch_or_silver_changes(lake, tmp_path):
    silver = lake.silver_trips
    for fare in (5, 6):
        ingest_trips(
            lake, {"b": write_trips_csv(tmp_path / str(fare), (8, fare), (8, fare))}
        )
        merge_delivery(lake, "b", is_new=fare == 5)
        assert collect_sorted_rows(silver.read(), "fare_amount") == [(fare,)]
    silver.replace_periods(
        silver.read().filter("false"), including=silver.periods_of(silver.read())
    )
    merge_delivery(lake, "b")
    assert collect_sorted_rows(silver.read(), "fare_amount") == [(6,)]


def test_export_overwrites_previous_output_and_supports_single_file_per_table(
    spark, star, tmp_path
):
    export_gold(star, str(tmp_path))
    export_gold(star, str(tmp_path), single_file=True)
    for name, df in read_tables(spark, str(tmp_path)).items():
        assert df.dtypes == star.read(name).dtypes
        assert_same_rows(collect_sorted_rows(df), collect_sorted_rows(star.read(name)))
    for name, *_, file_count, size_kb in collect_sorted_rows(
        summarize_export(spark, str(tmp_path))
    ):
        (file,) = (tmp_path / name).glob("*.parquet")
        assert (file_count, size_kb) == (
            1,
            pytest.approx(file.stat().st_size / 1024, abs=0.051),
        )


def test_export_manifest_lists_every_file_with_its_size(spark, awkward_dir):
    manifest = collect_sorted_rows(queries.export_manifest(spark, awkward_dir))
    assert {name for name, _, _ in manifest} == set(GOLD_SCHEMAS)
    assert all(
        Path(path.removeprefix("file:")).stat().st_size == size
        for _, path, size in manifest
    )


def test_export_writes_nothing_when_table_is_missing(star, tmp_path):
    incomplete_star = replace(star, folder=f"{tmp_path}/star")
    incomplete_star.table("dim_date").overwrite(star.read("dim_date"))
    with pytest.raises(FileNotFoundError, match="fact_trips"):
        export_gold(incomplete_star, f"{tmp_path}/export")
    assert not (tmp_path / "export").exists()


def test_reload_matches_columns_by_name_and_preserves_serving_schema(
    spark, star, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.serve(
        {
            name: star.read(name).withColumn("note", F.lit("stale"))
            for name in GOLD_SCHEMAS
        }
    )
    with pytest.raises(FileNotFoundError):
        warehouse.reload(f"{tmp_path}/export")
    assert warehouse.read("dim_date").first().note == "stale"

    def export_with_schema_drift(name):
        select_exprs = (
            f"{column} AS {column.upper()}"
            for column in reversed(GOLD_SCHEMAS[name].names)
        )
        star.read(name).selectExpr("1 AS SURPLUS", *select_exprs).write.parquet(
            f"{tmp_path}/export/{name}"
        )

    parallel_map(spark, export_with_schema_drift, GOLD_SCHEMAS)
    for _ in range(2):
        warehouse.reload(f"{tmp_path}/export")
    for name, df in warehouse.tables().items():
        assert df.columns == [*GOLD_SCHEMAS[name].names, "note"]
        assert_same_rows(
            collect_sorted_rows(df),
            [(*row, None) for row in collect_sorted_rows(star.read(name))],
        )
