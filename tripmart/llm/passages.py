"""Find documents that share a long sequence of words, regardless of its length in bytes.

Counting every word window would shuffle more data than the corpus itself. A first pass over a hash-based sample
of windows finds most duplicates. A second pass finds the rest using anchors (minimizers): identical windows have
the same minimum hash over their shorter n-grams, so only windows with a shared anchor need to be counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import GOLDEN_RATIO, mix64, run_bounds, sliding_window_argmin
from tripmart.llm.bloom import bloom_filter_join
from tripmart.llm.corpus import DOC_KEY_SCHEMA
from tripmart.llm.tasks import map_slices, materialize
from tripmart.llm.words import Words

# The first pass samples one in this many windows. This affects performance only, not the result.
_PROBE_SPACING = 64


def find_shared_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return the ``doc`` key of each text that shares ``window_words`` consecutive words with another row.

    ``texts`` must come from ``with_doc_key``. Texts are tokenized by ``Words`` and windows are compared by a
    64-bit hash. A duplicate row counts as another row, but a window repeated only within one text is not shared.
    """

    def build_sketches(batch: pa.RecordBatch) -> dict:
        rows, windows, anchors = _anchored_windows(batch, window_words)
        is_sampled = windows % _PROBE_SPACING == 0
        samples = _distinct_hashes_by_row(batch, rows[is_sampled], windows[is_sampled])
        return {
            "doc": batch["doc"],
            "windows": samples,
            "anchors": _distinct_hashes_by_row(batch, rows, anchors),
        }

    def get_candidate_windows(batch: pa.RecordBatch) -> dict:
        rows, windows, anchors = _anchored_windows(batch, window_words)
        bounds = run_bounds(anchors)
        mask = np.repeat(
            np.isin(anchors[bounds[:-1]], batch["anchors"].flatten().to_numpy()),
            np.diff(bounds),
        )
        return {
            "doc": batch["doc"],
            "windows": _distinct_hashes_by_row(batch, rows[mask], windows[mask]),
        }

    sketches = materialize(
        map_slices(
            texts,
            build_sketches,
            f"{DOC_KEY_SCHEMA}, windows array<bigint>, anchors array<bigint>",
        )
    )
    matched = materialize(_find_docs_with_shared_window(sketches))
    candidates = bloom_filter_join(
        texts, _find_unresolved_anchors(sketches, matched), "doc", keep_unlisted=False
    )
    windows = materialize(
        map_slices(
            candidates,
            get_candidate_windows,
            f"{DOC_KEY_SCHEMA}, windows array<bigint>",
        )
    )
    return matched.union(_find_docs_with_shared_window(windows)).distinct()


def _find_docs_with_shared_window(docs: DataFrame) -> DataFrame:
    windows = docs.select("doc", F.explode("windows").alias("window"))
    shared_windows = (
        windows.groupBy("window").count().filter("count > 1").select("window")
    )
    return (
        bloom_filter_join(windows, shared_windows, "window", keep_unlisted=False)
        .select("doc")
        .distinct()
    )


def _find_unresolved_anchors(sketches: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each document's ``anchors`` that occur in multiple rows, at least one of which is not in ``matched``."""
    anchor = F.explode("anchors").alias("anchor")
    flagged = sketches.join(
        matched.withColumn("settled", F.lit(True)), "doc", "left"
    ).select("settled", anchor)
    anchor_status = flagged.groupBy("anchor").agg(
        F.expr("count(*) > greatest(count(settled), 1) AS is_open")
    )
    unresolved = anchor_status.filter("is_open").select("anchor")
    doc_anchors = bloom_filter_join(
        sketches.select("doc", anchor), unresolved, "anchor", keep_unlisted=False
    )
    return doc_anchors.groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))


def _anchored_windows(
    batch: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and anchor of every window that does not cross a document boundary."""
    words = Words(batch["text"].to_pylist())
    anchor_words = max(1, window_words // 3)
    starts = words.gram_starts(window_words)
    ngrams = words.gram_hashes(anchor_words)
    max_offset = window_words - anchor_words
    hashes = ngrams[max_offset:].copy()
    for offset in range(0, max_offset, anchor_words):
        hashes *= GOLDEN_RATIO
        hashes += ngrams[offset : offset + len(hashes)]
    anchors = ngrams[sliding_window_argmin(ngrams, max_offset + 1)[starts]]
    return words.owners[starts], hashes[starts].view(np.int64), anchors.view(np.int64)


def _distinct_hashes_by_row(
    batch: pa.RecordBatch, rows: np.ndarray, hashes: np.ndarray
) -> pa.Array:
    """Return the distinct ``hashes`` for each row of the batch. ``rows`` must be sorted in ascending order."""
    dedup_keys = (
        hashes ^ mix64(np.arange(len(batch), dtype=np.uint64)).view(np.int64)[rows]
    )
    first_indices = run_bounds(dedup_keys)[:-1]
    first_indices = np.sort(
        first_indices[np.unique(dedup_keys[first_indices], return_index=True)[1]]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[first_indices], np.arange(len(batch) + 1)),
        hashes[first_indices],
    )
