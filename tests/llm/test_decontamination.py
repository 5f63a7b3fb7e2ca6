"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import duckdb
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
    read_rows,
)
from tests.support import collect_sorted_rows, table
from tripmart.llm.decontamination import drop_contaminated, find_contamination
from tripmart.llm.queries import benchmark_contamination
from tripmart.sql_files import load_sql

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(rows, items, ngram_size=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text):
            for start in range(max(len(words) - ngram_size, 0) + 1):
                ngram_index[words[start : start + ngram_size]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(ngram_index[ngram])
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def check(spark, rows, items, ngram_size=13):
    result_df = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items), ngram_size
    )
    assert_rows_equal(
        result_df.drop("spans").collect(),
        reference_contamination(rows, items, ngram_size),
    )


@pytest.mark.parametrize(
    ("size", "letters", "shortest"),
    [(13, "ab", 7), (13, "abcdefghijklmnopé", 1), (5, "abc", 3)],
)
def test_finds_all_matching_ngrams_in_repetitive_text(spark, size, letters, shortest):
    rng = random.Random(size)
    rows = [
        (n_words, " ".join(rng.choices(letters, k=n_words))) for n_words in range(150)
    ] + [(200, "a " * 90)]
    items = [
        (n_words, ", ".join(rng.choices(letters, k=n_words)).upper())
        for n_words in range(shortest, 40)
    ]
    check(spark, rows, [*items, (50, "a " * 14)], size)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(1, 40)
    twelve_words, thirteen_words = (
        " ".join(item.split()[5 : 5 + size]) for size in (12, 13)
    )
    rows = edge_case_documents() + [
        (1, twelve_words),
        (2, f"{generate_text(2, 247)} {thirteen_words}"),
        (3, f"{thirteen_words}\n{generate_text(3, 248)}"),
    ]
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, generate_text(9007, 20)),
        (3, None),
        (4, "?!"),
        (5, "END"),
    ]
    check(
        spark,
        rows,
        [
            *items,
            (6, generate_text(9008, 30)),
            (6, generate_text(9010, 30)),
            (7, generate_text(9005, 5000)),
        ],
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_common_phrase_requires_full_ngram_match(spark):
    phrase = generate_text(1, 12)
    items = [
        (item_id, f"{phrase} question{item_id} {generate_text(item_id + 2, 10)}")
        for item_id in range(2000)
    ]
    rows = [
        (doc_id, f"page{doc_id} {phrase} question{doc_id * 100}")
        for doc_id in range(2000)
    ]
    check(spark, rows, items)


def test_reports_spans_per_document_for_shared_ngrams(spark):
    item = generate_text(1, 20)
    docs = documents(
        spark, [(1, item), (2, f"one two {item}"), (3, f"{item} and {item}")]
    )
    result_df = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, [(7, item), (8, f"{item} more")])
    )
    assert {row.doc_id: (row.spans, row.item_ids) for row in result_df.collect()} == {
        1: ([(0, 20)], [7, 8]),
        2: ([(2, 22)], [7, 8]),
        3: ([(0, 20), (21, 41)], [7, 8]),
    }


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, edge_case_documents())
    contaminated_texts = [generate_text(seed, 120) for seed in (9007, 9008, 9010)]
    clean_df = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, enumerate(contaminated_texts))
    )
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.collect(),
        [row for row in docs.collect() if row.text not in contaminated_texts],
    )


def test_empty_tables(spark):
    check(spark, [(1, "a b")], [])
    check(spark, [], [(1, "a b")])


def test_sample_data_matches_python_and_duckdb_references(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            *doc_stats,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *doc_stats, item_ids, contaminated in reference_contamination(
            rows, read_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    actual = collect_sorted_rows(benchmark_contamination(spark, sample_dir))
    assert_rows_equal(actual, expected)

    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    assert_rows_equal(
        actual, connection.sql(load_sql("llm.benchmark_contamination")).fetchall()
    )
