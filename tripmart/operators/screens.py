"""Approximate key filters that isolate the few rows needing a shuffle by key, so the rest can skip it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.hashing import row_hash, row_hash_sql
from tripmart.operators.bloom import BloomFilter
from tripmart.sources.scratch import stage


@dataclass(frozen=True)
class ApproximateKeyFilter:
    """Bounded-size membership filter on ``keys``. Null keys compare equal.

    The false positive rate rises as the filter fills, but a matching key matches on all its rows in every table.
    """

    keys: Sequence[str]
    bloom: BloomFilter

    @classmethod
    def of(cls, keys_df: DataFrame, keys: Sequence[str]) -> ApproximateKeyFilter:
        """Build a filter that matches the keys in ``keys_df``."""
        return cls(keys, BloomFilter.with_blocks(keys_df, row_hash_sql(keys)))

    @classmethod
    def of_repeats(
        cls, df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
    ) -> ApproximateKeyFilter:
        """Build a filter for keys in ``df`` that are duplicated or also in ``existing``. Only hashes are shuffled."""
        key_hash = row_hash(keys).alias("key_hash")
        hashes = df.select(key_hash, F.lit(True).alias("is_new"))
        if existing is not None:
            hashes = hashes.union(existing.select(key_hash, F.lit(False)))
        duplicate_flags = hashes.groupBy("key_hash").agg(
            F.expr("count(*) > 1 AND bool_or(is_new) AS repeats")
        )
        return cls(
            keys, BloomFilter.with_blocks(duplicate_flags.filter("repeats"), "key_hash")
        )

    def staged(self) -> ApproximateKeyFilter:
        """Return a materialized copy of this filter for reuse, unaffected by later changes to its source tables."""
        return replace(self, bloom=replace(self.bloom, blocks=stage(self.bloom.blocks)))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each output scans it without a shuffle."""
        return self.bloom.split(df, row_hash_sql(self.keys))

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including any false positives."""
        return self.split(df)[0]
