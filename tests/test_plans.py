"""Tests for the trip model's business rules and physical query plans."""

from __future__ import annotations

import math
import re
from datetime import datetime

import pytest

from tests.support import (
    bronze,
    get_physical_plan,
    collect_sorted_rows,
    make_trip,
    write_tables,
)
from tripmart.plans import facts
from tripmart.plans import queries as plans
from tripmart.plans.mart import Mart
from tripmart.plans.rules import STANDARD_RULES
from tripmart.plans.silver import clean_trips, trip_copies
from tripmart.quality import queries as quality
from tripmart.reports import queries as reports


@pytest.mark.parametrize(
    ("changes", "failed"),
    [
        (
            {
                "trip_distance": 200.0,
                "fare_amount": 0.0,
                "total_amount": 0.0,
                "passenger_count": -1,
            },
            "",
        ),
        (
            {
                "trip_distance": None,
                "fare_amount": None,
                "passenger_count": None,
                "pickup_datetime": None,
            },
            "",
        ),
        ({"pickup_datetime": datetime(2019, 12, 31, 23, 59, 59)}, ""),
        (
            {"pickup_datetime": datetime(2020, 1, 1), "fare_amount": -0.01},
            "future_date,negative_fare",
        ),
        (
            {"trip_distance": 200.01, "fare_amount": 0.0, "passenger_count": None},
            "zero_fare,impossible_distance",
        ),
        (
            {"trip_distance": math.nan, "passenger_count": 0},
            "impossible_distance,zero_passengers",
        ),
    ],
)
def test_every_trip_is_either_valid_or_quarantined(spark, changes, failed):
    trips_df = trip_copies(bronze(spark, make_trip(**changes)))
    quarantined_df = STANDARD_RULES.quarantined(trips_df, datetime(2020, 1, 1))
    assert collect_sorted_rows(quarantined_df, "failed_rules") == (
        [(failed,)] if failed else []
    )
    assert STANDARD_RULES.passing(trips_df).isEmpty() == bool(failed)


def test_later_valid_duplicate_does_not_replace_invalid_trip(spark):
    legacy_duplicate = make_trip(batch=2, pickup_location_id=None, pu_location_id=10)
    silver_df = clean_trips(
        bronze(spark, make_trip(batch=1, passenger_count=0), legacy_duplicate)
    )
    assert collect_sorted_rows(silver_df, "batch_id", "passenger_count") == [
        ("batch_01", 0)
    ]
    assert STANDARD_RULES.passing(silver_df).isEmpty()


def test_fact_keys_are_unique_and_stable_after_repartitioning_and_quarantine(
    spark, awkward_dir
):
    mart = Mart(spark, awkward_dir)
    all_facts = collect_sorted_rows(
        facts.fact_trips(mart.silver_trips, mart.dimension)
        .drop("trip_distance")
        .fillna(0.0)
    )
    valid_facts = collect_sorted_rows(
        facts.fact_trips(mart.valid_trips.repartition(5), mart.dimension)
        .drop("trip_distance")
        .fillna(0.0)
    )
    assert len({row[0] for row in all_facts}) == len(all_facts)
    assert set(valid_facts) < set(all_facts)


def test_silver_plan_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(plans.silver_trips(spark, sample_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_date_dimension_prunes_scan_to_one_column(spark, sample_dir):
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in get_physical_plan(
        plans.dim_date(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query", [plans.fact_trips, plans.trips_denormalized, reports.revenue_rollup]
)
def test_small_dimensions_are_joined_without_shuffling_trips(spark, sample_dir, query):
    assert "SortMergeJoin" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        plans.silver_trips_from_csv,
        quality.dq_run_suite,
        reports.approx_heavy_routes,
        reports.route_statistics,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not [
        node for node in ("Cartesian", "NestedLoop", "Python", "Pandas") if node in plan
    ]


def test_fact_plan_shuffles_trips_only_for_deduplication(spark, sample_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)",
        get_physical_plan(plans.fact_trips(spark, sample_dir)),
    )
    assert shuffle_keys == ["pickup_datetime"]


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplication_is_not_recomputed_after_vendor_skew_detection(
    spark, awkward_dir
):
    assert "fare_amount" not in "".join(
        re.findall(r"Window.*", get_physical_plan(plans.fact_trips(spark, awkward_dir)))
    )


def test_latest_valid_trips_skip_dates_with_only_invalid_or_duplicate_trips(
    spark, tmp_path
):
    valid_trips = [
        make_trip(f"2019-01-{day:02} 08:00:00", vendor_id=vendor)
        for day in range(1, 29)
        for vendor in range(5)
    ]
    invalid_trip_with_duplicates = [
        make_trip("2019-03-01 08:00:00", passenger_count=0),
        *[make_trip("2019-03-01 08:00:00", batch=2)] * 30,
    ]
    rows = [
        *valid_trips,
        *invalid_trip_with_duplicates,
        make_trip("2019-04-01 08:00:00", fare_amount=-1.0),
        make_trip(None),
    ]
    mart = Mart(spark, write_tables(tmp_path, raw_trips=rows))
    latest_dates = collect_sorted_rows(mart.newest_valid_trips(10), "trip_date")
    all_dates = collect_sorted_rows(mart.valid_trips, "trip_date")
    assert (
        10 <= len(latest_dates) < len(all_dates) / 2
        and latest_dates == all_dates[-len(latest_dates) :]
    )
    assert collect_sorted_rows(mart.newest_valid_trips(141), "trip_date") == all_dates
