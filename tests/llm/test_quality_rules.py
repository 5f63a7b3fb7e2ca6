"""Test text statistics against a brute-force reference, and learned quality rules on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
    read_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, table
from tripmart.llm.corpus import read_table
from tripmart.llm.decision_list import Condition, Rule, learn_rules
from tripmart.llm.labels import sample_labelled_docs
from tripmart.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from tripmart.llm.queries import quality_verdicts


def reference_quality_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_reference_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(2)
    parts = ("a", "b ", "ab ", " ", "\n", "\r\n", "\v", "#", "|😀 ", "\u00a0")
    rows = edge_case_documents() + [
        (i, "".join(rng.choices(parts, k=i))) for i in range(300)
    ]
    rows += [
        (400, "a a a"),
        (401, "a a a a"),
        (402, generate_text(1, 49)),
        (403, generate_text(1, 50)),
        (404, "a b " * 100_000),
    ]
    expected = [
        (
            doc_id,
            *reference_quality_counts(text),
            not reference_quality_counts(text)[-1],
            None,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(evaluate_quality(documents(spark, rows), []).collect(), expected)


def test_counts_match_reference_on_generated_documents(spark, sample_dir):
    expected = [
        (doc_id, *reference_quality_counts(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        (row[:7] for row in quality_verdicts(spark, sample_dir).collect()), expected
    )


def test_sequential_covering_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(3)
    examples = rng.random((8000, 4)).view([(name, float) for name in "wxyz"])[:, 0]
    is_low_quality = (examples["x"] > 0.6) & (examples["y"] <= 0.4) | (
        examples["z"] > 0.9
    )
    rules = learn_rules(
        examples[:4000], (is_low_quality ^ (rng.random(8000) < 0.03))[:4000]
    )
    rejected = np.any([rule.covers(examples[4000:]) for rule in rules], axis=0)
    assert (rejected == is_low_quality[4000:]).mean() > 0.98
    assert len(rules) <= 5 and any(len(rule.conditions) > 1 for rule in rules)


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(4)
    assert (
        learn_rules(
            rng.random((3000, 2)).view([("x", float), ("y", float)])[:, 0],
            rng.random(3000) < 0.2,
        )
        == []
    )


def test_learned_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"))
    held_out_df = (
        evaluate_quality(docs, rules)
        .join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("n_words >= 50")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]


def test_reports_first_matching_rule_and_runs_in_one_native_pass(spark, sample_dir):
    rules = [
        Rule((Condition("n_words", True, 100), Condition("digit_share", False, 0.5)))
    ]
    rules.append(Rule((Condition("n_words", True, 70),)))
    docs = documents(
        spark, [(size, generate_text(size, size)) for size in (10, 60, 80, 120)]
    )
    assert collect_sorted_rows(
        evaluate_quality(docs, rules), "doc_id", "kept", "rule"
    ) == [
        (10, False, None),
        (60, True, None),
        (80, False, "n_words > 70"),
        (120, False, "n_words > 100 AND digit_share <= 0.5"),
    ]
    assert (
        drop_low_quality(docs, rules).collect() == docs.filter("doc_id = 60").collect()
    )
    plan = get_physical_plan(
        drop_low_quality(read_table(spark, sample_dir, "documents"), rules)
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all(text") <= 5 and plan.count("sort_array") == 1


def test_sampling_respects_limit_and_handles_edge_case_labels(spark):
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9008, 0),
        (9008, 1),
        (9010, 1),
        (5, 0),
    ]
    labels = table(spark, "doc_id bigint, quality int", edge_case_labels)
    docs = documents(spark, edge_case_documents())
    assert collect_sorted_rows(
        sample_labelled_docs(docs, labels, ["quality"], 10), "quality"
    ) == [(0,), (1,), (1,)]
    assert sample_labelled_docs(docs, labels, ["quality"], 2).count() == 2
    assert (
        learn_quality_rules(docs, labels.limit(0))
        == learn_quality_rules(documents(spark, []), labels)
        == []
    )
    assert evaluate_quality(documents(spark, []), []).collect() == []
