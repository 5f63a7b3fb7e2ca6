"""Compute TF-IDF weights for word shingles, using corpus-wide document frequencies.

One row per shingle would be far larger than the corpus, so shingles are shuffled as packed arrays. Documents
are hash-partitioned into blocks, and shingle hashes are range-partitioned. Each block computes partial document
frequencies, which are summed per hash range and sent back to the blocks. This pre-aggregation means a block
emits each shingle only once, however common it is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import from_blobs, run_bounds, to_blobs
from tripmart.llm.corpus import DOC_KEY_SCHEMA
from tripmart.llm.tasks import arrow_schema, ship_library, materialize
from tripmart.llm.words import Words

SHINGLE, WEIGHT = np.uint64, np.float32

_VECTOR_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, shingles binary, weights binary, total double, shared double"
)


def weighted_shingles(
    texts: DataFrame, shingle_words: int, min_shared: float, block_bytes: int
) -> DataFrame:
    """Return the TF-IDF vector of each row whose fraction of weight shared with others is at least ``min_shared``.

    ``texts`` must come from ``with_doc_key``. Omitted rows cannot reach a weighted Jaccard similarity of
    ``min_shared`` with any row. A shingle found in ``df`` of ``N`` documents is weighted by its term frequency
    times ``1 + log(N / df) / log(N)``, so text that is common only because it is heavily duplicated keeps at
    least half its weight. A text shorter than one shingle is treated as a single shingle.

    Returns ``doc``, the sorted ``shingles`` and their ``weights`` as packed arrays, and the weight sums ``total``
    and ``shared``. Shingles unique to a row are merged into one entry, which does not affect any similarity.
    """
    spark = texts.sparkSession
    ship_library(spark)
    n_docs, n_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 32)
    ).first()
    n_blocks = max(
        math.ceil((n_bytes or 0) / block_bytes), spark.sparkContext.defaultParallelism
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.lit(n_blocks))
    ).groupBy("block")
    output_schema = arrow_schema(_VECTOR_SCHEMA)

    def count_in_block(block: pa.Table) -> pa.Table:
        shingles, _, term_indices, _ = _term_counts(block, shingle_words)
        hash_range = ((shingles >> 32) * n_blocks >> 32).view(np.int64)
        bounds = run_bounds(hash_range)
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(bounds) - 1),
                "hash_range": hash_range[bounds[:-1]],
                "shingles": to_blobs(shingles, bounds),
                "holders": to_blobs(np.bincount(term_indices), bounds),
            }
        )

    def compute_tfidf(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, row_indices, term_indices, term_freqs = _term_counts(
            block, shingle_words
        )
        doc_freqs = from_blobs(
            global_counts.sort_by("hash_range")["holders"], np.int64
        )[0][term_indices]
        weights = term_freqs * (2 - np.log(doc_freqs) / math.log(max(n_docs, 2)))
        total = np.bincount(row_indices, weights)
        shared = np.bincount(row_indices, weights * (doc_freqs > 1))
        is_candidate = shared >= min_shared * total

        unique_indices = np.flatnonzero(is_candidate[row_indices] & (doc_freqs == 1))
        representative_indices = unique_indices[
            run_bounds(row_indices[unique_indices])[:-1]
        ]
        weights[representative_indices] = (total - shared)[
            row_indices[representative_indices]
        ]
        keep_mask = is_candidate[row_indices] & (doc_freqs > 1)
        keep_mask[representative_indices] = True
        bounds = run_bounds(row_indices[keep_mask])
        return pa.table(
            {
                "doc": block["doc"].filter(is_candidate),
                "shingles": to_blobs(shingles[term_indices[keep_mask]], bounds),
                "weights": to_blobs(weights[keep_mask].astype(WEIGHT), bounds),
                "total": total[is_candidate],
                "shared": shared[is_candidate],
            },
            schema=output_schema,
        )

    counted = blocks.applyInArrow(
        count_in_block,
        "block bigint, hash_range bigint, shingles binary, holders binary",
    )
    totals = counted.groupBy("hash_range").applyInArrow(
        _sum_document_frequencies, "block bigint, hash_range bigint, holders binary"
    )
    return blocks.cogroup(materialize(totals).groupBy("block")).applyInArrow(
        compute_tfidf, _VECTOR_SCHEMA
    )


def _term_counts(
    block: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles and sparse term frequencies (row indices, term indices, counts)."""
    texts = block["text"].to_pylist()
    words = Words(texts)
    starts = words.gram_starts(shingle_words)
    short_rows = np.flatnonzero(words.counts < shingle_words)
    text_hashes = np.array(
        [xxhash.xxh3_64_intdigest(texts[row]) for row in short_rows], SHINGLE
    )
    shingles, term_indices = np.unique(
        np.append(words.gram_hashes(shingle_words)[starts], text_hashes),
        return_inverse=True,
    )
    pairs, counts = np.unique(
        np.append(words.owners[starts], short_rows) << 32 | term_indices,
        return_counts=True,
    )
    return shingles, pairs >> 32, pairs & 2**32 - 1, counts


def _sum_document_frequencies(counted: pa.Table) -> pa.Table:
    shingles, bounds = from_blobs(counted["shingles"], SHINGLE)
    term_indices = np.unique(shingles, return_inverse=True)[1]
    doc_freqs = np.bincount(
        term_indices, from_blobs(counted["holders"], np.int64)[0]
    ).astype(np.int64)
    return counted.select(["block", "hash_range"]).append_column(
        "holders", to_blobs(doc_freqs[term_indices], bounds)
    )
