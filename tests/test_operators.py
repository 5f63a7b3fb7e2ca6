"""Tests for generic operators against brute-force implementations, with and without broadcast joins."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from tripmart.operators.columns import conform_to_schema
from tripmart.operators.components import connected_components
from tripmart.operators.dedupe import keep_first, keep_first_and_aggregate
from tripmart.operators.joins import join_as_of, join_lookup, join_one_to_one
from tripmart.operators.keys import add_row_number, with_hash_key
from tripmart.operators.overlaps import daily_peak_overlap
from tripmart.operators.proximity import cluster_nearby
from tripmart.operators.quantiles import quantile, build_ranked_histogram
from tripmart.operators.sizes import is_small
from tripmart.operators.versions import (
    MIN_EFFECTIVE_DATE,
    OPEN_END_DATE,
    build_versions,
    merge_versions,
)
from tripmart.operators.walks import all_pairs_shortest_paths, page_rank
from tripmart.schemas import INT, TEXT, build_schema
from tripmart.sources.scratch import stage

CHANGES_SCHEMA = "id int, change_date date, old_value string, new_value string"


def group_by_label(pairs):
    """Group (member, label) pairs by label and return the member sets, excluding singletons."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def components_by_brute_force(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_conform_to_schema_matches_columns_case_insensitively(spark):
    df = spark.sql("SELECT 'x' AS surplus, ' 7.0' AS ID, '8' AS id")
    assert collect_sorted_rows(
        conform_to_schema(df, build_schema(note=TEXT, id=INT))
    ) == [(None, 7)]
    with pytest.raises(PySparkException):
        conform_to_schema(df, build_schema(surplus=INT), lenient=False).collect()


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_one_intact_row_per_key_regardless_of_partitioning(
    spark, partitions
):
    records = [
        (1, 2, "a"),
        (1, 1, None),
        (1, 1, "z"),
        (1, None, "a"),
        (None, 5, "b"),
        (None, 4, "c"),
    ]
    df = table(spark, "key int, load int, value string", records).repartition(
        partitions
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["load"])) == [
        (None, 4, "c"),
        (1, 1, "z"),
    ]
    aggregated_df = keep_first_and_aggregate(
        df, ["key"], ["load", "value"], copies=F.count("*")
    )
    assert collect_sorted_rows(aggregated_df) == [(None, 4, "c", 2), (1, 1, "z", 4)]


def test_is_small_measures_size_when_estimate_is_inconclusive(spark):
    wide_df = spark.range(400_000).selectExpr("id", "repeat('x', 200) AS text")
    assert not is_small(wide_df)
    assert is_small(wide_df.filter("xxhash64(id) % 100 = 0"))


def test_highly_compressed_table_is_not_broadcast_or_numbered_in_single_task(spark):
    vendors_df = stage(
        spark.range(0, 1000, numPartitions=1).selectExpr(
            "id", "repeat('x', 100000) AS name"
        )
    )
    assert (
        sum(
            os.path.getsize(path.removeprefix("file://"))
            for path in vendors_df.inputFiles()
        )
        < 2**20
    )
    assert "Broadcast" not in get_physical_plan(
        join_lookup(spark.range(10), vendors_df, ["id"])
    )
    assert len(add_row_number(vendors_df, ["id"], "number").inputFiles()) > 1


def test_row_numbers_are_assigned_in_parallel(spark):
    ids = [None, *random.Random(2).sample(range(-(10**12), 10**12), 500)]
    numbered_df = add_row_number(table(spark, "id bigint", zip(ids)), ["id"], "number")
    assert collect_sorted_rows(numbered_df) == [
        (value, row_number)
        for row_number, value in enumerate([None, *sorted(ids[1:])], 1)
    ]
    assert len(numbered_df.inputFiles()) > 1


def test_hash_collisions_resolve_to_unique_keys_and_preserve_existing_keys(spark):
    def generate_keys(row_count):
        return dict(
            collect_sorted_rows(
                with_hash_key(
                    spark.range(row_count),
                    ["id"],
                    "key",
                    seniority=["id"],
                    spare_bits=60,
                )
            )
        )

    keys_before = generate_keys(100)
    keys_after = generate_keys(300)
    assert len(set(keys_after.values())) == 300
    assert keys_before.items() <= keys_after.items()


def test_hash_key_generation_skips_already_assigned_keys(spark):
    keyed_df = stage(
        with_hash_key(spark.range(200), ["id"], "key", seniority=["id"], spare_bits=60)
    )
    rekeyed_df = with_hash_key(
        spark.range(0, 200, 3),
        ["id"],
        "key",
        ["id"],
        60,
        taken=keyed_df.filter("id % 3 > 0"),
    )
    assert collect_sorted_rows(rekeyed_df) == collect_sorted_rows(
        keyed_df.filter("id % 3 = 0")
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    lookup_df = spark.range(0, 24_000, 8).selectExpr("id AS key", "id + 1 AS found")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "id", "found") == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "found"
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 12_000
    )


def test_one_to_one_join_is_null_safe(spark):
    left_df = table(spark, "k int, a int", [(None, 1), (1, 2)])
    right_df = table(spark, "k int, b int", [(None, 3), (2, 4)])
    assert collect_sorted_rows(join_one_to_one(left_df, right_df, ["k"], "full")) == [
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    ]


def test_scd2_versions_have_contiguous_date_ranges(spark):
    members_df = table(
        spark, "id int, name string", [(1, "listed"), (2, "steady"), (None, "nobody")]
    )
    changes = [
        (1, date(2019, 9, 1), "b", None),
        (1, date(2019, 7, 1), "a", "b"),
        (1, None, "x", "y"),
    ]
    unmatched_changes = [
        (3, date(2019, 1, 1), "x", "y"),
        (None, date(2019, 1, 1), "x", "y"),
    ]
    assert collect_sorted_rows(
        build_versions(
            members_df,
            table(spark, CHANGES_SCHEMA, changes + unmatched_changes),
            "id",
            "name",
        )
    ) == [
        (None, 1, "nobody", MIN_EFFECTIVE_DATE, OPEN_END_DATE, 1),
        (1, 1, "a", MIN_EFFECTIVE_DATE, date(2019, 6, 30), 0),
        (1, 2, "b", date(2019, 7, 1), date(2019, 8, 31), 0),
        (1, 3, None, date(2019, 9, 1), OPEN_END_DATE, 1),
        (2, 1, "steady", MIN_EFFECTIVE_DATE, OPEN_END_DATE, 1),
    ]


def test_merging_out_of_order_changes_matches_full_rebuild(spark):
    members_df = table(
        spark, "id int, name string", [(member_id, "listed") for member_id in range(5)]
    )
    changes = [
        (day % 4, date(2019, 1, day), f"old {day}", f"new {day}")
        for day in range(1, 15)
    ]
    random.Random(3).shuffle(changes)
    initial_changes_df = table(spark, CHANGES_SCHEMA, changes[:6])
    late_changes_df = table(spark, CHANGES_SCHEMA, changes[4:])
    merged_df = merge_versions(
        build_versions(members_df, initial_changes_df, "id", "name"),
        late_changes_df,
        "id",
        "name",
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        build_versions(members_df, table(spark, CHANGES_SCHEMA, changes), "id", "name")
    )


def test_as_of_join_matches_every_version_in_long_history(spark):
    days = [date(2019, 1, 1) + timedelta(days=offset) for offset in range(400)]
    changes_df = table(spark, CHANGES_SCHEMA, [(1, day, "", "") for day in days[2::2]])
    versions_df = build_versions(
        table(spark, "id int, name string", [(1, "")]), changes_df, "id", "name"
    )
    unmatched_rows = [(None, days[0]), (1, None), (2, days[0])]
    df = table(spark, "id int, day date", unmatched_rows + [(1, day) for day in days])
    joined_df = join_as_of(df, versions_df, "id", "day", ["version_no"])
    expected = [(*row, None) for row in unmatched_rows] + [
        (1, day, offset // 2 + 1) for offset, day in enumerate(days)
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(0, 12) / 4 for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 200)
    }
    records = [
        (key, value)
        for key, values in {**groups, 0: []}.items()
        for value in [*values, None]
    ]
    histogram_df = build_ranked_histogram(
        table(spark, "key int, value double", records), ["key"], "value"
    )
    expected = [
        (key, *np.quantile(values, [0.5, 0.9]).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            histogram_df.groupBy("key").agg(quantile(0.5), quantile(0.9))
        ),
        [(0, None, None), *expected],
    )


def test_daily_peak_overlap_matches_brute_force(spark):
    rng = random.Random(5)
    start_times = [
        datetime(2019, 3, 9) + timedelta(minutes=30 * rng.randrange(150))
        for _ in range(200)
    ]
    durations = [timedelta(minutes=minutes) for minutes in (-30, 0, 30, 90, 3000)]
    records = [
        (rng.choice(["a", None]), start_time, start_time + rng.choice(durations))
        for start_time in start_times
    ]
    valid_intervals = [record for record in records if record[2] > record[1]]
    peaks = {}
    for key, timestamp, _ in sorted(valid_intervals, key=lambda record: record[1]):
        active_count = sum(
            other_key == key and start <= timestamp < end
            for other_key, start, end in valid_intervals
        )
        if active_count > peaks.get((key, timestamp.date()), (0,))[0]:
            peaks[key, timestamp.date()] = (active_count, timestamp)
    intervals_df = table(spark, "key string, a timestamp_ntz, b timestamp_ntz", records)
    result_df = daily_peak_overlap(intervals_df, ["key"], "a", "b")
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*group, *peak) for group, peak in peaks.items()],
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, -leaf) for leaf in range(2, 200)]
        + [(999, 999), (1, 0)]
    )
    components_df = connected_components(table(spark, "src bigint, dst bigint", edges))
    assert group_by_label(
        collect_sorted_rows(components_df)
    ) == components_by_brute_force(edges)


def test_cluster_nearby_matches_pairwise_comparison(spark):
    rng = random.Random(6)
    points = [
        (rng.randrange(3), rng.randrange(-200, 200), rng.randrange(-40, 40))
        for _ in range(400)
    ]
    edges = [
        (left, right)
        for left, right in itertools.combinations(points, 2)
        if left[0] == right[0]
        and abs(left[1] - right[1]) <= 10
        and abs(left[2] - right[2]) <= 10
    ]
    clustered_rows = collect_sorted_rows(
        cluster_nearby(
            table(spark, "key int, x bigint, y bigint", points), ["key"], radius=10
        )
    )
    assert group_by_label(
        (row[:3], row[3]) for row in clustered_rows
    ) == components_by_brute_force(edges)


@pytest.mark.usefixtures("nothing_is_small")
def test_page_rank_matches_exact_solution_with_disconnected_component_and_dangling_node(
    spark,
):
    rng = random.Random(7)
    weights = {
        (rng.randrange(20), rng.randrange(22)): rng.randint(1, 50) for _ in range(70)
    }
    weights |= {(22, 23): 1, (23, 22): 5}
    nodes = sorted({node for edge in weights for node in edge})
    transition_matrix = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    edges_df = table(
        spark,
        "src int, dst int, weight int",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(collect_sorted_rows(page_rank(edges_df))) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-8
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(8)
    costs = {tuple(rng.sample(range(12), 2)): rng.randint(1, 40) / 4 for _ in range(25)}
    edges_df = table(
        spark,
        "src int, dst int, cost double",
        [(*edge, cost) for edge, cost in costs.items()],
    )
    for via, src, dst in itertools.product(range(12), repeat=3):
        if src != dst and (src, via) in costs and (via, dst) in costs:
            costs[src, dst] = min(
                costs.get((src, dst), np.inf), costs[src, via] + costs[via, dst]
            )
    assert_same_rows(
        collect_sorted_rows(all_pairs_shortest_paths(edges_df)),
        [(*pair, cost) for pair, cost in costs.items()],
    )
