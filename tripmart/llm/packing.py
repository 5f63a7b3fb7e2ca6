"""Bin-pack document pieces into fixed-length sequences without splitting them further.

Uses best-fit decreasing with a segment tree over remaining capacities (Ding et al., "Fewer
truncations improve language modeling", 2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tasks import arrow_schema, ship_library, materialize

_PLACEMENT_SCHEMA = "number bigint, sequence_id bigint, offset bigint"


class BestFitPacker:
    """Best-fit bin packer that looks up open sequences by free space in O(log ``capacity``) time.

    Leaf ``r`` of the segment tree holds ``r`` if some sequence has exactly that much free space, otherwise 0.
    Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest sequence it fits in, or a new one; return the sequence index and offset."""
        if free_space := self._tightest(length):
            sequence_index = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence_index = self._opened
            self._opened += 1
        if remaining := free_space - length:
            self._with_room[remaining].append(sequence_index)
            self._refresh(remaining)
        return sequence_index, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        tree, node = self._tree, 1
        if tree[node] < length:
            return 0
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]

    def _refresh(self, free_space: int) -> None:
        tree, node = self._tree, self._leaves + free_space
        subtree_max = free_space if self._with_room[free_space] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node //= 2


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pieces_per_shard: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, such as the output of ``tokenize_into_pieces``.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``. Each shard follows the corpus's length
    distribution and is packed independently, longest first, so sharding costs only a few extra sequences per
    shard. Only lengths and keys are sent to Python. Ties are broken by row hash to keep task retries deterministic.

    Every row is assigned a position, including duplicates, except that rows whose length is null, below 1 or
    above ``max_tokens`` get nulls. Existing ``sequence_id`` and ``offset`` columns are replaced, and all other
    columns pass through. Empty input produces empty output.
    """
    ship_library(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = materialize(
        rows.withColumns(
            {"draw": F.xxhash64("row"), "number": F.monotonically_increasing_id()}
        )
    )
    n_shards = max(math.ceil(rows.count() / pieces_per_shard), 1)
    length_col = F.col("row.length")
    sharded = rows.select(
        F.pmod("draw", F.lit(n_shards)).alias("shard"),
        F.when(length_col.between(1, max_tokens), length_col).alias("length"),
        "draw",
        "number",
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        packer = BestFitPacker(max_tokens)
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(max_tokens)
                sequence_index, offset = (
                    packer.place(length) if length else (None, None)
                )
                sequence_ids.append(
                    sequence_index * n_shards + shard if length else None
                )
                offsets.append(offset)
            yield pa.record_batch(
                [batch["number"], sequence_ids, offsets], schema=output_schema
            )

    output_schema = arrow_schema(_PLACEMENT_SCHEMA)
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", F.desc("length"), "draw", "number"
    )
    placements = ordered.mapInArrow(pack_partition, _PLACEMENT_SCHEMA)
    return rows.join(placements.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
