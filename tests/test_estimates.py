"""Test sketches and network reports against independently computed exact results."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.support import collect_sorted_rows, run_sql
from tripmart.reports import queries
from tripmart.sql_files import with_dependencies


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir: str, statement: str) -> list[tuple]:
    resolved_sql = with_dependencies(
        f"-- uses: jobs.valid_trips, plans.dim_taxi_zone\n{statement}"
    )
    return run_sql(data_dir, resolved_sql).fetchall()


def test_cardinalities_are_zero_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(
        queries.approx_batch_cardinalities(spark, empty_dir)
    ) == [(None, 0, 0, 0, 0)]
