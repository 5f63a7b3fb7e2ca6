"""Tests for weighted MinHash deduplication against exact pairwise similarity."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
    read_rows,
)
from tripmart.llm.near_duplicates import NearDuplicateDetector
from tripmart.llm.queries import near_duplicate_classes
from tripmart.llm.weighted_minhash import consistent_samples, weighted_jaccard


def reference_duplicate_clusters(rows):
    """Yield each row's ID, cluster ID and cluster size, using exact weighted Jaccard on all pairs that share a shingle."""
    postings = defaultdict(dict)
    for row_index, (_, text) in enumerate(rows):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        shingles = [
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        ] or [text or ""]
        for shingle, count in Counter(shingles).items():
            postings[shingle][row_index] = count
    overlap = np.zeros((len(rows), len(rows)))
    for counts in postings.values():
        idf = 1 + math.log(len(rows) / len(counts), len(rows))
        for i, count in counts.items():
            for j, other_count in counts.items():
                overlap[i, j] += idf * min(count, other_count)
    adjacency = (
        overlap / (overlap.diagonal() + overlap.diagonal()[:, None] - overlap) >= 0.8
    )
    labels = np.arange(len(rows))
    for i, j in np.argwhere(adjacency):
        labels[labels == labels[i]] = labels[j]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [rows[member][0] for member in np.flatnonzero(labels == label)]
        yield doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(10)
    shingles = np.sort(rng.integers(0, 2**64, 300, np.uint64))
    weights = np.exp(rng.normal(size=300) + spread * rng.normal(size=(2, 300))).astype(
        np.float32
    )
    left = (shingles[:280], weights[0, :280])
    right = (shingles[10:], weights[1, 10:])
    samples = consistent_samples(
        *map(np.append, left, right), np.array([0, 280, 570]), 4000
    )
    assert (samples[0] == samples[1]).mean() == pytest.approx(
        weighted_jaccard(left, right), abs=0.025
    )


@pytest.mark.parametrize(
    "search",
    [NearDuplicateDetector(), NearDuplicateDetector(block_bytes=9000, tile_size=3)],
)
def test_clusters_transitive_and_near_threshold_duplicates(spark, search):
    rows = [
        (seed, replace_random_words(generate_text(1, 300), seed, 2 + seed % 8))
        for seed in range(60)
    ]
    rows += [(100 + seed, generate_text(100 + seed, 80)) for seed in range(30)] + [
        (200, generate_text(2, 300))
    ]
    for seed in range(201, 230):
        rows.append((seed, replace_random_words(rows[-1][1], seed, 4 + seed % 3)))
    expected = list(reference_duplicate_clusters(rows))
    assert 35 < len({cluster_id for _, cluster_id, _ in expected}) < 100
    assert_rows_equal(search.classify(documents(spark, rows)).collect(), expected)


def test_deduplicates_edge_cases_and_large_clusters(spark):
    rows = edge_case_documents() + [
        (1, "The end."),
        (2, "the end"),
        (3, "The end."),
        (4, "?!"),
        (5, generate_text(9007, 120)),
    ]
    rows += [(seed, generate_text(3, 100)) for seed in range(100, 160)] + [
        (6, replace_random_words(generate_text(9005, 60_000), 1, 300))
    ]
    rows += [
        (seed, replace_random_words(generate_text(4, 200), seed, 1))
        for seed in range(200, 260)
    ]
    docs = documents(spark, rows)
    expected = list(reference_duplicate_clusters(rows))
    assert {
        (100, 100, 60),
        (259, 200, 60),
        (9005, 6, 2),
        (None, 5, 2),
        (3, 1, 2),
        (2, 2, 1),
    } <= set(expected)
    assert_rows_equal(NearDuplicateDetector().classify(docs).collect(), expected)

    deduplicated_rows = NearDuplicateDetector().drop(docs).collect()
    assert set(deduplicated_rows) <= set(docs.collect())
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        1,
        2,
        4,
        5,
        6,
        100,
        200,
        9001,
        9003,
        9004,
        9006,
        9008,
        9008,
        9010,
    ]


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().classify(documents(spark, [])).collect() == []


def test_sample_data_matches_reference(spark, sample_dir):
    expected = reference_duplicate_clusters(
        read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(near_duplicate_classes(spark, sample_dir).collect(), expected)
