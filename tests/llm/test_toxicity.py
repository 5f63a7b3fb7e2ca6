"""Test classifier chains on held-out documents. The abusive texts are synthetic test data."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
)
from tests.support import collect_sorted_rows, table
from tripmart.llm.classifier_chain import ClassifierChain, SparseFeatures
from tripmart.llm.corpus import read_table
from tripmart.llm.toxicity import score_toxicity, train_toxicity_chain


def generate_labelled_docs(seeds):
    """Yield ``(doc_id, text, is_insult, is_threat, is_toxic)`` for each seed, where toxic means insult or threat."""
    for seed in seeds:
        is_insult = seed % 5 == 0
        is_threat = seed % 7 == 0
        yield seed, generate_text(
            seed, 60
        ) + " you idiot" * is_insult + " or else" * is_threat, is_insult, is_threat, is_insult or is_threat


def test_categories_from_keywords_or_label_columns_generalize_to_held_out_documents(
    spark,
):
    train_rows = list(generate_labelled_docs(range(600)))
    held_out_rows = list(generate_labelled_docs(range(1000, 1200)))
    labels = [
        (doc_id, int(is_threat), int(is_toxic))
        for doc_id, _, _, is_threat, is_toxic in train_rows
    ]
    labels += [(None, 1, 1), (9001, 0, 0), (9002, None, 1)]
    labels = table(spark, "doc_id bigint, threat int, toxic int", labels)
    docs = documents(spark, [row[:2] for row in train_rows] + edge_case_documents())
    chain = train_toxicity_chain(docs, labels, {"insult": ("idiot",), "threat": ()})

    scores = score_toxicity(
        documents(spark, [row[:2] for row in held_out_rows] + edge_case_documents()),
        chain,
    )
    actual = scores.selectExpr(
        "doc_id", "insult_score > 0.5", "threat_score > 0.5", "toxic"
    ).collect()
    non_toxic_rows = [
        (doc_id, False, False, False) for doc_id, _ in edge_case_documents()
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *true_labels) for doc_id, _, *true_labels in held_out_rows]
        + non_toxic_rows,
    )


def test_chain_weight_reflects_out_of_fold_accuracy_of_previous_classifier():
    rng = np.random.default_rng(12)
    features = SparseFeatures.of_texts(
        [
            (generate_text(seed, 300) + " cue" * (seed % 4 == 0)).encode()
            for seed in range(900)
        ]
    )

    def fit_chain_weight(labels: np.ndarray) -> float:
        chain = ClassifierChain.fit(
            features, {"first": labels, "second": labels}, n_folds=3, max_words=500
        )
        return chain.links["second"].weights[-2]

    assert fit_chain_weight(np.arange(900) % 4 == 0) > 3
    assert fit_chain_weight(rng.random(900) < 0.1) < 1


def test_training_respects_max_entries_and_handles_empty_tables(spark):
    rows = list(generate_labelled_docs(range(100)))
    docs = documents(spark, [row[:2] for row in rows])
    labels = table(
        spark, "doc_id bigint, toxic int", [(row[0], int(row[-1])) for row in rows]
    )
    for chain in (
        train_toxicity_chain(docs, labels, max_entries=10),
        train_toxicity_chain(docs, labels.limit(0)),
    ):
        assert set(
            collect_sorted_rows(score_toxicity(docs, chain), "toxic", "toxic_score")
        ) == {(False, 0.0)}
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_held_out_precision_and_recall_on_generated_documents(spark, sample_dir):
    larger_sample_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(
        docs, train_toxicity_chain(docs, labels.filter("doc_id % 4 != 0"))
    )
    held_out_df = labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS truth")
    confusion_matrix = Counter(
        collect_sorted_rows(scores.join(held_out_df, "doc_id"), "truth", "toxic")
    )
    assert confusion_matrix[1, True] >= 19 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] >= 9 * confusion_matrix[1, False]
