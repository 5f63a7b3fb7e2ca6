"""Test that row-numbering and multi-pass operators are deterministic under stage retries."""

from __future__ import annotations

import pytest

from tests.llm.corpora import assert_rows_equal
from tests.support import losing_shuffle_files, collect_sorted_rows
from tripmart.llm import queries


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_classes, queries.packed_pieces, queries.repeat_removal],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_dir, query):
    expected = collect_sorted_rows(query(spark, sample_dir))
    with losing_shuffle_files(spark):
        assert_rows_equal(collect_sorted_rows(query(spark, sample_dir)), expected)
