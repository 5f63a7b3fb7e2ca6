"""Test induced suffix sorting against a naive sort, and repeat removal against brute-force window counts."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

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
from tests.support import collect_sorted_rows
from tripmart.llm.queries import repeat_removal
from tripmart.llm.repeats import RepeatRemover
from tripmart.llm.spill import SpillStorage
from tripmart.llm.suffix_sort import sort_suffixes


def reference_repeat_removal(rows, window_bytes):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[i : i + window_bytes])
        for text in texts
        for i in range(len(text) - window_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - window_bytes + 1):
            if counts[hash(text[i : i + window_bytes])] > 1:
                removed[i : i + window_bytes] = True
        n_spans = int(np.diff(removed, prepend=False, append=False).sum()) // 2
        yield doc_id, len(text), int(removed.sum()), n_spans, np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def check(spark, rows, remover):
    actual = remover.remove(documents(spark, rows)).collect()
    assert_rows_equal(
        [(*row[:3], len(row.spans), bytes(row.kept)) for row in actual],
        reference_repeat_removal(rows, remover.window_bytes),
    )


def generate_adversarial_strings():
    rng = random.Random(7)
    fibonacci = b"\2"
    previous = b"\1"
    while len(fibonacci) < 300:
        fibonacci, previous = fibonacci + previous, fibonacci
    yield from (
        b"",
        b"\1",
        b"\1" * 70,
        b"\2\1" * 40,
        bytes(range(1, 60)),
        bytes(range(60, 0, -1)) * 3,
        fibonacci,
    )
    for alphabet_size in (2, 3, 5, 200) * 4:
        parts = [
            bytes(rng.choices(range(1, alphabet_size + 1), k=rng.randint(1, 30)))
            for _ in range(4)
        ]
        yield b"".join(rng.choices(parts, k=rng.randint(1, 20)))


@pytest.mark.parametrize(
    ("block", "max_lcp"), [(2, 1000), (9, 5), (40, 1000), (5000, 21)]
)
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, block, max_lcp):
    for text in generate_adversarial_strings():
        suffix_array = sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
        expected_lcps = [
            len(os.path.commonprefix([text[i:], text[j:]]))
            for i, j in zip(suffix_array, suffix_array[1:])
        ]
        blocks = sort_suffixes(
            np.frombuffer(text + b"\0", np.uint8),
            256,
            max_lcp,
            SpillStorage(str(tmp_path), block),
        )
        actual = [
            pair
            for positions, lcps in blocks
            for pair in zip(positions.tolist(), lcps.tolist())
        ]
        assert actual == [
            (i, min(lcp, max_lcp)) for i, lcp in zip(suffix_array, [0, *expected_lcps])
        ], text


def test_sort_peak_memory_is_well_below_suffix_array_size(tmp_path):
    text = np.frombuffer((generate_text(8, 150_000) * 2).encode() + b"\0", np.uint8)
    tracemalloc.start()
    n_capped_lcps = sum(
        int((lcps == 400).sum())
        for _, lcps in sort_suffixes(text, 256, 400, SpillStorage(str(tmp_path), 2**13))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_capped_lcps == len(text) // 2 - 399
    assert peak_bytes < 8 * len(text) / 3 and not os.listdir(tmp_path)


@pytest.mark.parametrize(
    "remover",
    [
        RepeatRemover(24),
        RepeatRemover(24, shard_bytes=900, block_items=200),
        RepeatRemover(24, max_route_bytes=150),
    ],
    ids=["one shard", "many shards", "crowded routes"],
)
def test_repeats_are_found_across_shards(spark, remover):
    rng = random.Random(9)
    parts = ["".join(rng.choices("abé", k=rng.randint(1, 25))) for _ in range(40)]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 9))))
        for doc_id in range(120)
    ]
    check(
        spark,
        [
            *rows,
            (200, "c" * 24),
            (201, "d" * 25),
            (202, "ef" * 13),
            (203, "g" * 12),
            (204, "g" * 23),
        ],
        remover,
    )


def test_handles_edge_cases_near_duplicates_and_boilerplate(spark):
    boilerplate = generate_text(1, 90)
    original = generate_text(2, 2000)
    hex_text = generate_text(3, 200).encode().hex()
    rows = edge_case_documents() + [
        (seed, f"{generate_text(seed, 9)} {boilerplate} {generate_text(-seed, 9)}")
        for seed in range(100, 700)
    ]
    rows += [(seed, replace_random_words(original, seed, 20)) for seed in range(10, 14)]
    rows += [
        (1, f"<{hex_text[:400]}>"),
        (2, f"[{hex_text[:400]}]"),
        (3, f"<{hex_text[-399:]}>"),
        (4, hex_text[-399:]),
    ]
    check(spark, rows, RepeatRemover())


@pytest.mark.usefixtures("unmounted_checkpoints")
def test_supports_checkpoint_dir_accessible_only_to_spark(spark):
    rows = [
        (seed, replace_random_words(generate_text(1, 400), seed, 2))
        for seed in range(6)
    ]
    check(spark, rows, RepeatRemover(block_items=200))


def test_handles_empty_input(spark):
    check(spark, [], RepeatRemover())


def test_repeat_removal_matches_reference_on_generated_documents(spark, sample_dir):
    expected = reference_repeat_removal(
        read_rows(sample_dir, "documents", "doc_id", "text"), 400
    )
    digests = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in expected
    ]
    assert_rows_equal(collect_sorted_rows(repeat_removal(spark, sample_dir)), digests)
