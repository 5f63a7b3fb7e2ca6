"""Blocked Bloom filter for separating rows that need a shuffle from rows that can skip it.

Each key sets two bits in each of the four 64-bit words of one block, so a probe touches one cache line
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the bit array at 16 MB. Above about 8 million keys the false positive rate rises, but results stay exact.
MAX_BLOCKS = 2**19 - 1

_BITS_PER_KEY = 16
# For each word in a block, the offsets of its two bit indexes within the key hash.
BIT_FIELDS = {
    "_word_0": (0, 6),
    "_word_1": (12, 18),
    "_word_2": (24, 30),
    "_word_3": (36, 42),
}


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter stored as a DataFrame of its non-empty blocks, with at most ``n_blocks`` rows."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys_df: DataFrame, hash_sql: str, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter sized for ``keys_df``, scanning it twice. ``hash_sql`` computes the 64-bit key hash."""
        # An odd block count makes the block index depend on all bits of the hash.
        n_blocks = min(
            keys_df.count() * _BITS_PER_KEY // (64 * len(BIT_FIELDS)) | 1, max_blocks
        )
        return cls.with_blocks(keys_df, hash_sql, n_blocks)

    @classmethod
    def with_blocks(
        cls, keys_df: DataFrame, hash_sql: str, n_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter with ``n_blocks`` blocks, skipping the count. Small inputs still yield a small table."""
        word_aggs = (
            F.expr(f"bit_or({_bit_mask_sql(word)}) AS {word}") for word in BIT_FIELDS
        )
        hashes = keys_df.selectExpr(f"{hash_sql} AS _hash")
        return cls(
            hashes.groupBy(F.pmod("_hash", F.lit(n_blocks)).alias("_block")).agg(
                *word_aggs
            ),
            n_blocks,
        )

    def split(self, df: DataFrame, hash_sql: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed = df.withColumn("_hash", F.expr(hash_sql)).join(
            F.broadcast(self.blocks),
            F.expr(f"pmod(_hash, {self.n_blocks}) = _block"),
            "left",
        )
        all_bits_set = " AND ".join(
            f"(~{word} & {_bit_mask_sql(word)}) = 0" for word in BIT_FIELDS
        )
        might_contain = F.expr(f"coalesce({all_bits_set}, false)")
        temp_cols = ("_hash", *self.blocks.columns)
        return probed.filter(might_contain).drop(*temp_cols), probed.filter(
            ~might_contain
        ).drop(*temp_cols)

    def to_array(self) -> np.ndarray:
        """Collect the filter into an array with one row per block, for use with ``probe_bloom_filter``."""
        arrow_table = self.blocks.toArrow()
        blocks = np.zeros((self.n_blocks, len(BIT_FIELDS)), np.int64)
        blocks[arrow_table["_block"].to_numpy()] = np.column_stack(
            [arrow_table[word].to_numpy() for word in BIT_FIELDS]
        )
        return blocks


def _bit_mask_sql(word: str) -> str:
    first, second = (
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
        for offset in BIT_FIELDS[word]
    )
    return f"({first} | {second})"
