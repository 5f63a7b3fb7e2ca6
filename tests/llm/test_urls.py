"""Test URL filtering and the underlying Bloom filter."""

from __future__ import annotations

import posixpath
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, table
from tripmart.llm.bloom import MAX_BLOCKS, BloomFilter, probe_bloom_filter
from tripmart.llm.urls import SiteRule, canonical_url, evaluate_urls

RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("allow", "net", "/es/"),
    SiteRule("block", "net", "/es/"),
)


def make_pages_df(spark, urls):
    conflicting_columns = dict.fromkeys(
        ("host", "listed", "canonical_url", "_hash"), F.lit("theirs")
    )
    return table(spark, "page_id bigint, url string", enumerate(urls)).withColumns(
        conflicting_columns
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "http://EXAMPLE.com/en/1?a=/b": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com:81/en/": ("example.com:81", "/en/", None, "allow"),
        "x://É.net/es/a://b": ("É.net", "/es/a://b", "net/es/", "block"),
        "https://example.com/listed": ("example.com", "/listed", "com/", "allow"),
        "https://www.example.org/listed/#top": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        "https://example.org/"
        + "a/" * 100_000: ("example.org", "/" + "a/" * 100_000, None, "allow"),
        "example.org/listed": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "http://example.org/listed",
        "http://example.org/listed",
        "http://example.com/listed",
        None,
        "",
        "x",
    ]
    result_df = evaluate_urls(
        make_pages_df(spark, expected), make_pages_df(spark, blocklist), RULES
    )
    assert [row[1:5] for row in collect_sorted_rows(result_df)] == list(
        expected.values()
    )


def test_equivalent_urls_share_a_canonical_url(spark):
    equivalent_urls = [
        "http://example.org/a/b?x=1&y=2",
        "HTTPS://me@WWW.Example.ORG.:443/a//./b/?y=2&utm_source=feed&x=1#top",
        "https://example.org/a/b/index.html?x=1&&y=2&ref=z",
    ]
    distinct_urls = [
        "http://example.org/a/B?x=1&y=2",
        "http://example.org:8080/a/b?x=1&y=2",
        "http://example.org/a/b",
    ]
    actual = [
        url
        for _, url in collect_sorted_rows(
            make_pages_df(spark, equivalent_urls + distinct_urls).select(
                "page_id", canonical_url(F.col("url"))
            )
        )
    ]
    assert actual[:3] == ["example.org/a/b?x=1&y=2"] * 3
    assert len(set(actual)) == 4


def test_percent_encoding_and_dot_segments_do_not_bypass_blocklist(spark):
    expected = {
        "http://ex%41mple.org/%7e%61/b%2fc?%78=1": "block",
        "http://example.org/../x/y/%2E%2e/.././~a/b%2Fc?x=1": "block",
        "http://example.org/"
        + "x/" * 20_000
        + "../" * 20_000
        + "~a/b%2Fc?x=1": "block",
        "http://example.org/~a/b/c?x=1": "allow",
        "http://example.org/%257Ea/b%2Fc?x=1": "allow",
        "http://example.org/x/..~a/b%2Fc?x=1": "allow",
        "http://example.org/%zz%00%ff%4%": "allow",
    }
    result_df = evaluate_urls(
        make_pages_df(spark, expected),
        make_pages_df(spark, ["https://example.org/~a/b%2Fc?x=1"]),
    )
    assert [
        verdict for _, verdict in collect_sorted_rows(result_df, "page_id", "verdict")
    ] == list(expected.values())


def test_path_normalization_matches_posix_normpath(spark):
    rng = random.Random(11)
    segments = ("a", "b", "", ".", "..", "..", "...", "..c")
    paths = [
        "/".join(["/a", *rng.choices(segments, k=rng.randint(0, 9))])
        for _ in range(500)
    ]
    result_df = make_pages_df(
        spark, [f"http://example.org{path}" for path in paths]
    ).select("page_id", canonical_url(F.col("url")))
    assert [url for _, url in collect_sorted_rows(result_df)] == [
        f"example.org{posixpath.normpath(path)}".rstrip("/") for path in paths
    ]


@pytest.mark.parametrize("max_blocks", [1, MAX_BLOCKS])
def test_removes_false_positives_even_when_bloom_filter_is_saturated(spark, max_blocks):
    urls = [f"http://example.org/{page_id}" for page_id in range(3000)]
    result_df = evaluate_urls(
        make_pages_df(spark, urls),
        make_pages_df(spark, urls[::3]),
        max_blocks=max_blocks,
    )
    assert collect_sorted_rows(result_df, "page_id", "listed") == [
        (page_id, page_id % 3 == 0) for page_id in range(3000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_sql_and_numpy(
    spark,
):
    bloom = BloomFilter.build(spark.range(5000), "xxhash64(id)")
    probes_df = spark.range(50_000).withColumn("hash", F.xxhash64("id"))
    candidates_df, non_members_df = bloom.split(probes_df, "hash")
    candidate_ids = [row_id for row_id, _ in collect_sorted_rows(candidates_df)]
    assert candidate_ids[:5000] == list(range(5000)) and len(candidate_ids) < 5000 + 450
    assert non_members_df.count() == 50_000 - len(candidate_ids)
    hashes = np.array([hash_value for _, hash_value in collect_sorted_rows(probes_df)])
    assert probe_bloom_filter(bloom.to_array(), hashes).tolist() == candidate_ids


def test_handles_duplicate_pages_null_ids_and_empty_tables(spark):
    duplicates_df = table(
        spark, "page_id bigint, url string", [(None, "http://example.org/")] * 3
    )
    assert (
        collect_sorted_rows(
            evaluate_urls(duplicates_df, duplicates_df), "page_id", "verdict"
        )
        == [(None, "block")] * 3
    )
    assert (
        collect_sorted_rows(
            evaluate_urls(duplicates_df, make_pages_df(spark, [])), "verdict"
        )
        == [("allow",)] * 3
    )
    assert evaluate_urls(make_pages_df(spark, []), duplicates_df, RULES).collect() == []
