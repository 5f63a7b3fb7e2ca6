"""Tests for license scanning on injected license text, and for banded alignment against full-matrix Smith-Waterman."""

from __future__ import annotations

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
from tripmart.llm.license_texts import LICENSE_TEMPLATES
from tripmart.llm.licenses import TemplateIndex, align_in_band, scan_licenses
from tripmart.llm.queries import license_matches

MIT = " ".join(LICENSE_TEMPLATES["MIT:text"].split())


def scan_text(text: str, min_coverage: float = 0.8) -> list[tuple[str, str, float]]:
    matches = TemplateIndex(LICENSE_TEMPLATES).scan([text.encode()], min_coverage)[0]
    return [(name, text[start:end], coverage) for start, end, name, coverage in matches]


def reference_alignment_score(
    template, document, is_in_band=lambda row, column: True
) -> int:
    scores = np.zeros((len(template) + 1, len(document) + 1), int)
    for row, template_word in enumerate(template):
        for column, document_word in enumerate(document):
            if is_in_band(row, column):
                diagonal_score = scores[row, column] + (
                    2 if template_word == document_word else -1
                )
                scores[row + 1, column + 1] = max(
                    0,
                    diagonal_score,
                    scores[row, column + 1] - 1,
                    scores[row + 1, column] - 1,
                )
    return scores.max()


def test_banded_alignment_matches_reference_within_band():
    rng = np.random.default_rng(11)
    for _ in range(300):
        template, document = (rng.integers(0, 4, rng.integers(1, 25)) for _ in range(2))
        diagonal, band = int(rng.integers(-5, 15)), int(rng.integers(0, 8))
        alignment = align_in_band(template, document, diagonal, band)
        assert alignment.score == reference_alignment_score(
            template, document, lambda row, column: abs(column - row - diagonal) <= band
        )
        if alignment.score:
            assert (
                reference_alignment_score(
                    template, document[alignment.first : alignment.stop]
                )
                >= alignment.score
            )
            assert (
                alignment.score / 2
                <= alignment.matched
                <= alignment.stop - alignment.first
            )


def test_detects_every_template_with_correct_name_and_span(spark):
    prefix = f"😀 {generate_text(1, 50)}\n"
    rows = [
        (doc_id, f"{prefix}{text}\n{generate_text(2, 50)}")
        for doc_id, text in enumerate(LICENSE_TEMPLATES.values())
    ]
    expected = [
        (doc_id, [(len(prefix), len(prefix) + len(text.rstrip("./")), name, 1.0)])
        for doc_id, (name, text) in enumerate(LICENSE_TEMPLATES.items())
    ]
    scan_results = scan_licenses(
        documents(spark, rows + edge_case_documents())
    ).collect()
    matches = [
        (doc_id, [tuple(match) for match in doc_matches])
        for doc_id, doc_matches in scan_results
    ]
    assert_rows_equal(
        matches, expected + [(doc_id, []) for doc_id, _ in edge_case_documents()]
    )


def test_reports_coverage_for_modified_and_truncated_licenses():
    # The license text is intentionally corrupted.
    words = replace_random_words(MIT, 1, 5).upper().split()
    [(name, _, coverage)] = scan_text(
        "\n// ".join([*words[:30], "and", "also", *words[30:60], *words[63:]])
    )
    assert name == "MIT:text" and 0.85 < coverage < 0.95
    truncated_text = " ".join(MIT.split()[:44])
    assert scan_text(truncated_text) == []
    assert scan_text(f"{generate_text(3, 20)} {truncated_text}", 0.4) == [
        ("MIT:text", truncated_text.rstrip(","), pytest.approx(0.5, abs=0.03))
    ]


def test_reports_every_notice_in_document():
    matches = scan_text("All rights reserved. " * 300 + f"{MIT} {MIT}")
    assert [name for name, _, _ in matches] == [
        "LicenseRef-Proprietary:notice"
    ] * 300 + ["MIT:text"] * 2


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [(1, MIT)]), {}).collect() == [(1, [])]
    with pytest.raises(ValueError, match="fewer than"):
        TemplateIndex({"short": "public domain"})


def test_detects_license_notices_in_sample_data(spark, sample_dir):
    phrases = {
        "General Public License, version 3": "GPL-3.0:notice",
        "All rights reserved": "LicenseRef-Proprietary:notice",
        "CC BY-NC 4.0": "CC-BY-NC-4.0:notice",
        "under the MIT License": "MIT:notice",
        "Apache License, Version 2.0": "Apache-2.0:notice",
    }
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = {
        (doc_id, name)
        for doc_id, text in rows
        for phrase, name in phrases.items()
        if phrase in text
    }
    actual = set(
        collect_sorted_rows(
            license_matches(spark, sample_dir).dropna(), "doc_id", "template"
        )
    )
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
