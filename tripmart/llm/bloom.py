"""Probe a Bloom filter inside a task, or use one to prefilter a join and reduce its shuffle."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tripmart.llm.tasks import materialize
from tripmart.operators.bloom import BIT_FIELDS, MAX_BLOCKS, BloomFilter


def probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit ``hashes`` that may be in the Bloom filter ``blocks``."""
    candidate_indices = np.arange(len(hashes))
    block_indices = hashes % len(blocks)
    for word_index, (first_shift, second_shift) in enumerate(BIT_FIELDS.values()):
        bitmask = 1 << (hashes >> first_shift & 63) | 1 << (hashes >> second_shift & 63)
        is_match = blocks[block_indices, word_index] & bitmask == bitmask
        candidate_indices = candidate_indices[is_match]
        block_indices = block_indices[is_match]
        hashes = hashes[is_match]
    return candidate_indices


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    keep_unlisted: bool = True,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_key``: a left join if ``keep_unlisted``, otherwise an inner join.

    Only rows that pass a Bloom filter of the lookup keys are shuffled to the exact hash join, where
    adaptive execution splits skewed keys. The other rows skip the shuffle, at the cost of a second scan.
    """
    lookup_df = materialize(lookup_df)
    hash_expr = f"xxhash64({join_key})"
    candidate_df, unmatched_df = BloomFilter.build(
        lookup_df, hash_expr, max_blocks
    ).split(df, hash_expr)
    joined_df = candidate_df.join(
        lookup_df.hint("shuffle_hash"), join_key, "left" if keep_unlisted else "inner"
    )
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if keep_unlisted
        else joined_df
    )
