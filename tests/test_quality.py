"""Tests that quality checks detect defects the jobs never produce, and that check errors are isolated."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import bronze, collect_sorted_rows, table, make_trip
from tripmart.plans.rules import STANDARD_RULES, RowRules
from tripmart.plans.silver import trip_copies
from tripmart.quality.outliers import find_fare_outliers
from tripmart.quality.quarantine import count_trips_by_validity
from tripmart.quality.queries import quarantine_stats
from tripmart.quality.sql_checks import run_sql_checks
from tripmart.quality.suite import CheckedTables, Suite


@pytest.fixture
def tables(spark):
    """Two trips for one vendor, a duplicate fact row for the first, and a vendor with no current SCD2 row."""
    trips = trip_copies(
        bronze(
            spark,
            make_trip("2019-01-01 08:00:00"),
            make_trip("2019-02-01 08:00:00", trip_distance=60.0),
        )
    )
    facts = trips.unionByName(trips.filter("trip_distance < 60")).selectExpr(
        "*", "1 AS date_key", "1 AS vendor_sk"
    )
    return CheckedTables(
        trips,
        facts,
        table(spark, "vendor_id int, is_current int", [(1, 0), (1, 1), (2, 0)]),
    )


def get_non_passing_checks(results):
    return {
        name: (value, status) for name, value, status in results if status != "PASS"
    }


def test_structural_checks_are_reported_per_batch(tables):
    results_by_batch = Suite().run(tables, ["batch_01", "batch_02"])
    assert get_non_passing_checks(results_by_batch["batch_01"]) == {
        "fact_trips_row_count_matches_silver": (1, "FAIL"),
        "fact_trips_no_duplicates": (1, "FAIL"),
        "dim_vendor_scd2_has_current": (1, "FAIL"),
    }
    assert get_non_passing_checks(results_by_batch["batch_02"]) == {
        "dim_vendor_scd2_has_current": (1, "FAIL")
    }


def test_thresholds_and_custom_checks_are_configurable(tables):
    suite = Suite(
        RowRules(50, date(2019, 1, 15)),
        ["trip_distance"],
        row_checks={"it's tipped": "tip_amount > 0"},
    )
    failures = get_non_passing_checks(suite.run(tables, ["batch_01"])["batch_01"])
    assert (
        failures["fact_trips_no_impossible_distance"]
        == failures["fact_trips_no_future_dates"]
        == (1, "FAIL")
    )
    assert failures["it's tipped"] == (3, "FAIL")


def test_check_errors_do_not_affect_other_checks(tables):
    suite = Suite(
        duplicate_keys=["no_such_column"],
        row_checks={"aborts": "1 / (trip_distance - 60) > 0"},
    )
    results = suite.run(tables, ["batch_01"])["batch_01"]
    assert [result.test_name for result in results] == list(suite.names)
    assert get_non_passing_checks(results) == {
        "fact_trips_row_count_matches_silver": (1, "FAIL"),
        "fact_trips_no_duplicates": (-1, "ERROR"),
        "dim_vendor_scd2_has_current": (1, "FAIL"),
        "aborts": (-1, "ERROR"),
    }


def test_check_error_in_one_batch_does_not_affect_other_batches(tables):
    results_by_batch = Suite(row_checks={"aborts": "1 / (trip_distance - 60) > 0"}).run(
        tables, ["batch_01", "batch_02"]
    )
    assert [results[-1].status for results in results_by_batch.values()] == [
        "ERROR",
        "PASS",
    ]


def test_sql_check_must_return_a_numeric_scalar(spark):
    checks = {
        "zero": "SELECT count_if(id > 5) FROM numbers",
        "fraction": "SELECT 0.2",
        "misspelt": "SELEKT 1",
        "many rows": "SELECT id FROM numbers",
        "no rows": "SELECT id FROM numbers WHERE id > 5",
        "null": "SELECT max(id) FROM numbers WHERE id > 5",
        "text": "SELECT '0'",
    }
    expected = {
        "fraction": (1, "FAIL"),
        **dict.fromkeys(list(checks)[2:], (-1, "ERROR")),
    }
    assert (
        get_non_passing_checks(
            run_sql_checks(spark, checks, {"numbers": spark.range(3)})
        )
        == expected
    )


def test_sql_checks_leave_session_temp_views_unchanged(spark):
    spark.range(7).createOrReplaceTempView("mine")
    views = {"mine": spark.range(2), "other": spark.range(1)}
    assert run_sql_checks(spark, {"rows": "SELECT count(*) FROM mine"}, views) == [
        ("rows", 2, "FAIL")
    ]
    assert spark.table("mine").count() == 7
    assert not spark.catalog.tableExists("other")


def test_invalid_percentage_rounds_half_up(spark):
    trips = trip_copies(
        bronze(spark, make_trip(passenger_count=0), *[make_trip()] * 31)
    )
    assert collect_sorted_rows(count_trips_by_validity(trips, STANDARD_RULES)) == [
        ("batch_01", 32, 1, 31, 3.13)
    ]


def test_empty_batch_has_zero_counts_and_null_percentage(spark, sample_dir):
    assert collect_sorted_rows(quarantine_stats(spark, sample_dir))[-1] == (
        "batch_07",
        0,
        0,
        0,
        None,
    )


def test_fare_of_exactly_three_times_the_median_is_not_an_outlier(spark):
    trips = bronze(
        spark, *(make_trip(fare_amount=fare) for fare in [3.3] * 5 + [9.9, 9.91, 1e300])
    )
    assert collect_sorted_rows(find_fare_outliers(trips), "fare_amount") == [
        (9.91,),
        (1e300,),
    ]


def test_storage_errors_propagate_instead_of_becoming_check_errors(
    spark, tables, tmp_path
):
    # The file is corrupt on purpose.
    (tmp_path / "part-0.parquet").write_bytes(b"not Parquet")
    corrupt_df = spark.read.schema(tables.facts.schema).parquet(str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Suite().run(
            CheckedTables(tables.trips, corrupt_df, tables.dim_vendor), ["batch_01"]
        )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_sql_checks(
            spark, {"rows": "SELECT count(*) FROM facts"}, {"facts": corrupt_df}
        )
