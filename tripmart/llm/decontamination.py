"""Detect benchmark contamination in training documents by winnowing.

Both sides keep the minimum k-gram hash of every window of words (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003). Identical windows select the same k-gram,
so joining on fingerprints finds every shared window. Each candidate match is then expanded to the full
windows around it and verified against the benchmark, which makes the result exact.

Benchmark fingerprints are deduplicated before the join, so the cost of a phrase shared by many documents
and many items scales with the sum of the two counts rather than their product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import run_bounds, sliding_window_argmin
from tripmart.llm.bloom import BloomFilter, probe_bloom_filter
from tripmart.llm.corpus import (
    DOC_KEY_SCHEMA,
    covered_length,
    with_doc_key,
    merge_spans,
    text_bytes,
    join_findings,
)
from tripmart.llm.tasks import map_slices, materialize
from tripmart.llm.words import Words

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# ``reach`` is the winnowing window size in words. ``context`` holds the words around the k-gram,
# starting at word offset ``position`` in the text.
_FINGERPRINTS_SCHEMA = """n_words bigint,
    fingerprints array<struct<reach: int, hash: bigint, position: bigint, context: array<binary>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Text is
    tokenized by ``Words``. A document word counts as a hit if it falls within an occurrence of any window.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (zero-based word ranges
    of the hits), the sorted distinct ``item_ids`` and ``contaminated``, which is true if there are hits and
    they make up at least ``min_hit_percent`` percent of the words.

    Null and empty texts have no words, on either side. Items with a null id produce hits but are omitted
    from ``item_ids``. The benchmark may be empty or of any size: only a bounded Bloom filter is broadcast.
    """
    metrics = _measure_contamination(docs, benchmark, window_words, min_hit_percent)
    return metrics.select(
        F.col("doc.id").alias("doc_id"),
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated = _measure_contamination(
        docs, benchmark, window_words, min_hit_percent
    ).filter("contaminated")
    joined = join_findings(docs, contaminated.select("doc", "contaminated").distinct())
    return joined.filter(F.isnull("contaminated")).select("row.*")


def _measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: float
) -> DataFrame:
    item_fingerprints = materialize(_item_fingerprints(benchmark, window_words))
    doc_fingerprints = materialize(
        _document_fingerprints(docs, item_fingerprints, window_words)
    )

    distinct_fingerprints = materialize(
        item_fingerprints.select("reach", "hash", "window_words").distinct()
    )
    candidates = doc_fingerprints.select("doc", F.inline("fingerprints")).join(
        distinct_fingerprints, ["reach", "hash"]
    )
    item_windows = materialize(
        _explode_windows(item_fingerprints).select("window", "item_id").distinct()
    )
    occurrences = _explode_windows(candidates).join(item_windows, "window", "left_semi")
    matches = merge_spans(
        occurrences, F.sort_array(F.collect_set("window")).alias("windows")
    )
    return (
        doc_fingerprints.select("doc", "n_words")
        .join(_with_item_ids(matches, item_windows), "doc", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumn("n_hit", covered_length("spans"))
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def _item_fingerprints(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Compute the fingerprints of each benchmark item.

    For short items, the window size is rounded down to a power of two, so that documents only need to be
    winnowed at a few window sizes.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"].to_pylist())
        rounded_counts = 2 ** np.log2(np.maximum(words.counts, 1)).astype(int)
        winnow_sizes = np.where(
            words.counts >= window_words, window_words, rounded_counts
        )
        fingerprints: list[list[tuple]] = [[] for _ in range(len(batch))]
        for winnow_size in set(winnow_sizes.tolist()):
            positions, hashes = _winnow(words, winnow_size)
            mask = winnow_sizes[words.owners[positions]] == winnow_size
            for row, fingerprint in _attach_context(
                words, winnow_size, window_words, positions[mask], hashes[mask]
            ):
                fingerprints[row].append(fingerprint)
        return {
            "item_id": batch["item_id"],
            "n_words": words.counts,
            "fingerprints": fingerprints,
        }

    items = benchmark.select("item_id", text_bytes().alias("text"))
    winnowed = map_slices(
        items,
        fingerprint_batch,
        f"item_id {items.dtypes[0][1]}, {_FINGERPRINTS_SCHEMA}",
    )
    window_length = (
        F.least("n_words", F.lit(window_words)).cast("int").alias("window_words")
    )
    return winnowed.select("item_id", window_length, F.inline("fingerprints"))


def _document_fingerprints(
    docs: DataFrame, item_fingerprints: DataFrame, window_words: int
) -> DataFrame:
    """Return each document's word count and the fingerprints that pass the benchmark's Bloom filter."""
    winnow_sizes = [
        row.reach for row in item_fingerprints.select("reach").distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.build(item_fingerprints, "hash").to_array()
    )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"].to_pylist())
        fingerprints: list[list[tuple]] = [[] for _ in range(len(batch))]
        for winnow_size in winnow_sizes:
            positions, hashes = _winnow(words, winnow_size)
            mask = probe_bloom_filter(bloom_filter.value, hashes)
            for row, fingerprint in _attach_context(
                words, winnow_size, window_words, positions[mask], hashes[mask]
            ):
                fingerprints[row].append(fingerprint)
        return {
            "doc": batch["doc"],
            "n_words": words.counts,
            "fingerprints": fingerprints,
        }

    return map_slices(
        with_doc_key(docs),
        fingerprint_batch,
        f"{DOC_KEY_SCHEMA}, {_FINGERPRINTS_SCHEMA}",
    )


def _kgram_size(winnow_size: int) -> int:
    return winnow_size // 2 + 1


def _winnow(words: Words, winnow_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams with the minimum hash in any window of ``winnow_size`` words."""
    hashes = words.gram_hashes(_kgram_size(winnow_size))
    selected = sliding_window_argmin(
        hashes, winnow_size - _kgram_size(winnow_size) + 1
    )[words.gram_starts(winnow_size)]
    positions = selected[run_bounds(selected)[:-1]]
    return positions, hashes[positions].view(np.int64)


def _attach_context(
    words: Words,
    winnow_size: int,
    window_words: int,
    positions: np.ndarray,
    hashes: np.ndarray,
) -> Iterator[tuple[int, tuple]]:
    """Yield each fingerprint's row index and record, including all words that can share a window with its k-gram."""
    max_length = min(2 * winnow_size - 1, window_words)
    for start, gram_hash, row in zip(
        positions.tolist(), hashes.tolist(), words.owners[positions].tolist()
    ):
        text_start, text_end = words.bounds[row : row + 2].tolist()
        first = max(start + _kgram_size(winnow_size) - max_length, text_start)
        yield row, (
            winnow_size,
            gram_hash,
            first - text_start,
            words.between(first, min(start + max_length, text_end)),
        )


def _explode_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each context into windows of ``window_words`` words, with ``start``, ``end`` and a ``window`` digest."""
    window_length = F.col("window_words")
    max_shift = F.size("context") - F.col("window_words")
    exploded = fingerprints.filter(max_shift >= 0).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), max_shift))
    )
    start = F.col("position") + F.col("shift")
    words = F.slice("context", F.col("shift") + 1, window_length).cast("array<string>")
    digest = F.unhex(F.sha2(F.array_join(words, " "), 256))
    return exploded.withColumns(
        {"start": start, "end": start + window_length, "window": digest}
    )


def _with_item_ids(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``doc``, ``spans`` and ``item_ids``, looking up the ids once per distinct set of ``windows``."""
    matches = materialize(
        matches.withColumn(
            "quoted",
            F.sha2(F.array_join(F.col("windows").cast("array<string>"), ""), 256),
        )
    )
    matched_windows = matches.select(
        "quoted", F.explode("windows").alias("window")
    ).distinct()
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    item_lookup = materialize(
        matched_windows.join(item_windows, "window").groupBy("quoted").agg(item_ids)
    )
    return matches.join(item_lookup, "quoted").select("doc", "spans", "item_ids")
