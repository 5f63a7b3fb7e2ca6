"""Tests for shared passage detection against brute-force word n-gram counts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
    read_rows,
)
from tests.support import collect_sorted_rows
from tripmart.llm.corpus import with_doc_key
from tripmart.llm.passages import find_shared_passages
from tripmart.llm.queries import repeat_removal, repeats_and_shared_passages
from tripmart.llm.repeats import RepeatRemover


def reference_shared_passages(rows, ngram_size):
    tokenized_docs = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for _, text in rows
    ]
    ngram_sets = [
        {
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        }
        for words in tokenized_docs
    ]
    doc_frequency = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [
        (doc_id, any(doc_frequency[ngram] > 1 for ngram in ngrams))
        for (doc_id, _), ngrams in zip(rows, ngram_sets)
    ]


def test_flags_shared_fifty_word_passage_below_removal_threshold(spark):
    at_threshold, below_threshold, unshared = (
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("abc", (50, 49, 60))
    )
    passages = [
        at_threshold,
        f"({at_threshold.upper()})",
        below_threshold,
        below_threshold,
        f"{unshared} {unshared}",
    ]
    rows = [
        (n, f"{generate_text(n, 30)} x{n} {passage} y{n} {generate_text(n + 10, 30)}")
        for n, passage in enumerate(passages)
    ]
    actual = (
        RepeatRemover()
        .remove(documents(spark, rows + edge_case_documents()), passage_words=50)
        .collect()
    )
    assert_rows_equal(
        [(row.doc_id, row.shares_passage) for row in actual],
        reference_shared_passages(rows + edge_case_documents(), 50),
    )
    passage_results = sorted(
        (row.doc_id, row.n_removed, row.shares_passage)
        for row in actual
        if row.doc_id in range(5)
    )
    assert passage_results == [
        (0, 0, True),
        (1, 0, True),
        (2, 0, False),
        (3, 0, False),
        (4, 0, False),
    ]


def test_shared_anchor_requires_full_passage_match(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abé", k=rng.randint(0, 30))))
        for doc_id in range(200)
    ]
    actual = collect_sorted_rows(
        find_shared_passages(with_doc_key(documents(spark, rows)), 9), "doc.id"
    )
    assert actual == [
        (doc_id,)
        for doc_id, shares_passage in reference_shared_passages(rows, 9)
        if shares_passage
    ]
    assert 20 < len(actual) < 120


def test_empty_input_returns_flag_column_and_no_rows(spark):
    result_df = RepeatRemover().remove(documents(spark, []), passage_words=50)
    assert result_df.columns[-1] == "shares_passage" and not result_df.collect()


def test_passage_flag_does_not_affect_repeat_removal_on_sample_data(spark, sample_dir):
    actual = collect_sorted_rows(repeats_and_shared_passages(spark, sample_dir))
    assert_rows_equal(
        [row[:-1] for row in actual],
        collect_sorted_rows(repeat_removal(spark, sample_dir)),
    )
    expected = reference_shared_passages(
        read_rows(sample_dir, "documents", "doc_id", "text"), 50
    )
    assert_rows_equal([(row[0], row[-1]) for row in actual], expected)
