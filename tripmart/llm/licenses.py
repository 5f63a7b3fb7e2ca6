"""Detect licence texts in documents, including slightly reworded or truncated copies.

An inverted index of the templates' winnowed fingerprints finds candidate templates and their approximate
offsets. Each candidate is then scored with a word-level banded local alignment around that offset.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import sliding_window_argmin
from tripmart.llm.corpus import text_bytes
from tripmart.llm.license_texts import LICENSE_TEMPLATES
from tripmart.llm.tasks import map_slices
from tripmart.llm.words import Words

# Limit the size because the index is broadcast. The full SPDX licence list is about a third of this limit.
MAX_TEMPLATE_BYTES = 2**24

_GRAM_WORDS = 3
_WINNOW_WINDOW = 4
_PRESENCE_SLOTS = 2**20
_MIN_FINGERPRINT_SHARE = 0.2
_MATCH, _MISMATCH, _GAP = 2, -1, -1

_MATCHES_SCHEMA = (
    "matches array<struct<start: int, end: int, template: string, coverage: double>>"
)


class Alignment(NamedTuple):
    """A local alignment's score, matched word count, and word range ``[first, stop)`` in the document."""

    score: int
    matched: int
    first: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id`` and licence ``matches``, sorted by position. Null or empty texts have none.

    A match has ``start`` and ``end`` (code point offsets, end exclusive), the ``template`` name and
    ``coverage``, the fraction of template words matched, which is at least ``min_coverage``. Matching ignores
    case and punctuation. Overlapping matches are resolved by highest score, then highest coverage, then
    template name. Rows are scanned independently, without a shuffle.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates))

    def scan_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "matches": index.value.scan(batch["text"].to_pylist(), min_coverage),
        }

    doc_texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_slices(doc_texts, scan_batch, f"doc_id bigint, {_MATCHES_SCHEMA}")


class TemplateIndex:
    """An inverted index from winnowed fingerprints to template names and word offsets."""

    def __init__(self, templates: Mapping[str, str]):
        if sum(len(text.encode()) for text in templates.values()) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
            )
        self._words: dict[str, np.ndarray] = {}
        self._postings: dict[int, list[tuple[str, int]]] = {}
        for name, text in templates.items():
            words = Words([text.encode()])
            if not len(gram_hashes := words.gram_hashes(_GRAM_WORDS)):
                raise ValueError(f"template {name} has fewer than {_GRAM_WORDS} words")
            self._words[name] = words.hashes
            # Keep all fingerprints of short notices; otherwise one changed word could cause a missed match.
            window = min(_WINNOW_WINDOW, 1 + len(gram_hashes) // 16)
            for position in set(sliding_window_argmin(gram_hashes, window).tolist()):
                self._postings.setdefault(int(gram_hashes[position]), []).append(
                    (name, position)
                )
        self._present = np.zeros(_PRESENCE_SLOTS, bool)
        self._present[
            [fingerprint % _PRESENCE_SLOTS for fingerprint in self._postings]
        ] = True

    def scan(
        self, texts: list[bytes], min_coverage: float
    ) -> list[list[tuple[int, int, str, float]]]:
        """Return the non-overlapping ``(start, end, template, coverage)`` matches in each text."""
        words, matches = Words(texts), [[] for _ in texts]
        for row, hits in self._look_up(words).items():
            offset = words.bounds[row]
            doc_hashes = words.hashes[offset : words.bounds[row + 1]]
            candidates = [
                (alignment, alignment.matched / len(self._words[name]), name)
                for name, diagonals in hits.items()
                for alignment in self._align_candidates(name, doc_hashes, diagonals)
            ]
            covered, selected = np.zeros(len(doc_hashes), bool), []
            for alignment, coverage, name in sorted(
                candidates, key=lambda match: (-match[0].score, -match[1], match[2])
            ):
                if (
                    coverage >= min_coverage
                    and not covered[alignment.first : alignment.stop].any()
                ):
                    covered[alignment.first : alignment.stop] = True
                    selected.append(
                        (
                            *words.byte_span(
                                offset + alignment.first, offset + alignment.stop
                            ),
                            name,
                            coverage,
                        )
                    )
            char_offsets = np.append(
                0, np.cumsum(np.frombuffer(texts[row], np.uint8) & 0xC0 != 0x80)
            )
            matches[row] = [
                (char_offsets[start], char_offsets[end], *rest)
                for start, end, *rest in sorted(selected)
            ]
        return matches

    def _look_up(self, words: Words) -> dict[int, dict[str, list[int]]]:
        """Return the template's starting word offset implied by each fingerprint hit, grouped by text and template."""
        gram_hashes = words.gram_hashes(_GRAM_WORDS)
        starts = words.gram_starts(_GRAM_WORDS)
        hits: dict[int, dict[str, list[int]]] = defaultdict(lambda: defaultdict(list))
        for start in starts[
            self._present[gram_hashes[starts].view(np.int64) & _PRESENCE_SLOTS - 1]
        ].tolist():
            for name, position in self._postings.get(int(gram_hashes[start]), ()):
                row = words.owners[start]
                hits[row][name].append(int(start - words.bounds[row]) - position)
        return hits

    def _align_candidates(
        self, name: str, document: np.ndarray, diagonals: list[int]
    ) -> Iterator[Alignment]:
        """Align the template at each start offset supported by enough fingerprint hits."""
        template = self._words[name]
        diagonals = sorted(diagonals)
        band = min(2 + len(template) // 8, len(template) - 1)
        min_hits = (
            _MIN_FINGERPRINT_SHARE * (len(template) - _GRAM_WORDS + 1) / _WINNOW_WINDOW
        )
        index = 0
        while index < len(diagonals):
            diagonal = diagonals[index]
            if (
                bisect_right(diagonals, diagonal + band)
                - bisect_left(diagonals, diagonal - band)
                >= min_hits
            ):
                yield align_in_band(template, document, diagonal, band)
            index = bisect_right(diagonals, diagonal + band // 2)


def align_in_band(
    template: np.ndarray, document: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Find the best local alignment that pairs template word ``i`` only with words within ``band`` of ``diagonal + i``.

    Runs banded Smith-Waterman one row at a time. Each cell packs its path's score, match count and start
    offset into one integer, so a larger value means a better path and no traceback is needed.
    """
    band_start, width = diagonal - band, 2 * band + 1
    positions = np.arange(band_start, band_start + len(template) + width)
    band_words = document.take(positions, mode="clip")
    in_bounds = (positions >= 0) & (positions < len(document))
    match_unit = len(positions) + 1
    score_unit = match_unit * (len(template) + 1)
    columns = np.arange(width)
    gap_penalties = _GAP * score_unit * columns

    cells, best, best_stop = columns, 0, 0
    for row, word in enumerate(template):
        is_match = (band_words[row : row + width] == word) & in_bounds[
            row : row + width
        ]
        candidates = cells + np.where(
            is_match, _MATCH * score_unit + match_unit, _MISMATCH * score_unit
        )
        candidates[:-1] = np.maximum(candidates[:-1], cells[1:] + _GAP * score_unit)
        # Reset any path with a negative score to an empty alignment starting at the next word.
        cells = np.maximum(
            np.maximum.accumulate(candidates - gap_penalties) + gap_penalties,
            columns + row + 1,
        )
        column = int(cells.argmax())
        if cells[column] // match_unit > best // match_unit:
            best = int(cells[column])
            best_stop = row + column + 1
    return Alignment(
        best // score_unit,
        best % score_unit // match_unit,
        band_start + best % match_unit,
        band_start + best_stop,
    )
