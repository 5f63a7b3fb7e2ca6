"""Cluster near-duplicate documents using weighted MinHash LSH.

Two documents are connected by an edge if they share a signature band and their weighted Jaccard similarity
meets the threshold. Clusters are the connected components of that graph, computed without enumerating all
pairs in a bucket: members are first compared with a single pivot, which connects most of them, and only
those still in different clusters are then compared pairwise, in tiles of bounded size.

Per-bucket and per-cluster aggregates are materialized before being joined back to the members, because
adaptive query execution (AQE) cannot split a skewed key in a join that reuses an aggregate's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import from_blobs
from tripmart.llm.corpus import with_doc_key, join_findings
from tripmart.llm.shingles import SHINGLE, WEIGHT, weighted_shingles
from tripmart.llm.tasks import map_groups, map_slices, materialize
from tripmart.llm.weighted_minhash import (
    band_hashes,
    consistent_samples,
    weighted_jaccard,
)
from tripmart.operators.components import connected_components

# Allow for float32 rounding in the weights, so a pair exactly at the threshold still matches.
_TOLERANCE = 1e-6

_VECTOR_COLUMNS = ("shingles", "weights", "total", "shared")
_EDGE_SCHEMA = "src bigint, dst bigint"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Detect near-duplicate documents. The default bands miss 1 in 14,000 pairs at similarity 0.8.

    A task holds roughly ``block_bytes`` of text, or twice ``tile_size`` vectors, in memory at a time;
    neither setting affects the result. Texts shorter than one shingle, including null and empty texts,
    match only exact duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    block_bytes: int = 2**22
    tile_size: int = 256

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (smallest id in its cluster) and ``class_size`` (row count).

        Duplicate rows count as separate cluster members, and null ids sort last.
        """
        texts = with_doc_key(docs)
        return texts.join(self._grouped(texts), "doc", "left").selectExpr(
            "doc.id AS doc_id",
            "coalesce(keeper, doc).id AS class_id",
            "coalesce(class_size, 1) AS class_size",
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to one row per cluster, keeping the row with the smallest id and all its columns."""
        annotated = join_findings(docs, self._grouped(with_doc_key(docs)))
        unique_rows = annotated.filter(
            "keeper IS NULL OR (doc = keeper AND n_rows = 1)"
        ).select("row")
        duplicates = annotated.filter("doc = keeper AND n_rows > 1").groupBy("doc")
        deduped = duplicates.agg(
            F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
        ).select("row")
        return unique_rows.union(deduped).select("row.*")

    @property
    def _least_similarity(self) -> float:
        return self.threshold - _TOLERANCE

    def _grouped(self, texts: DataFrame) -> DataFrame:
        """Return ``doc``, ``n_rows``, ``keeper`` (the canonical document) and ``class_size`` for multi-row clusters."""
        weighted = weighted_shingles(
            texts, self.shingle_words, self._least_similarity, self.block_bytes
        )
        weighted = materialize(
            weighted.withColumn(
                "digest", F.unhex(F.sha2(F.concat("shingles", "weights"), 256))
            )
        )
        vectors = materialize(self._signed(weighted))

        members = materialize(self._with_pivots(vectors))
        pivot_components = connected_components(self._links_to_pivots(members, vectors))
        labelled = _relabel(
            members.selectExpr("bucket", "node", "node AS label"), pivot_components
        )
        merged_components = connected_components(
            self._links_across_classes(labelled, vectors)
        )

        labels = _relabel(
            _relabel(vectors.selectExpr("digest", "node AS label"), pivot_components),
            merged_components,
        )
        rows = materialize(
            weighted.groupBy("doc", "digest")
            .agg(F.count("*").alias("n_rows"))
            .join(labels, "digest")
        )
        clusters = rows.groupBy("label").agg(
            F.expr("min(struct(doc.id IS NULL, doc)).doc AS keeper"),
            F.sum("n_rows").alias("class_size"),
        )
        return rows.join(materialize(clusters.filter("class_size > 1")), "label").drop(
            "label", "digest"
        )

    def _signed(self, weighted: DataFrame) -> DataFrame:
        """Deduplicate the vectors and add a ``node`` id and the LSH ``buckets`` to each."""

        def compute_buckets(batch: pa.RecordBatch) -> dict:
            shingles, bounds = from_blobs(batch["shingles"], SHINGLE)
            weights = from_blobs(batch["weights"], WEIGHT)[0]
            samples = consistent_samples(
                shingles, weights, bounds, self.n_bands * self.band_size
            )
            return dict(
                zip(batch.column_names, batch.columns),
                buckets=list(band_hashes(samples, self.n_bands)),
            )

        schema = "digest binary, shingles binary, weights binary, total double, shared double, buckets array<bigint>"
        distinct = weighted.select("digest", *_VECTOR_COLUMNS).dropDuplicates(
            ["digest"]
        )
        with_buckets = map_slices(
            distinct, compute_buckets, schema, sized_by="shingles", slice_bytes=2**18
        )
        return with_buckets.withColumn("node", F.monotonically_increasing_id())

    def _with_pivots(self, vectors: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node`` and ``pivot`` for the non-pivot members of each bucket.

        The pivot is the member with the smallest fraction of unique weight. Members with too little shared
        weight to match even the bucket's lowest-weight vector are pruned.
        """
        members = vectors.select(
            "node", "total", "shared", F.explode("buckets").alias("bucket")
        )
        unique_ratio = 1 - F.col("shared") / F.col("total") + F.hash("node") / 2.0**60
        buckets = members.groupBy("bucket").agg(
            F.min_by("node", unique_ratio).alias("pivot"),
            F.min("total").alias("lightest"),
            F.count("*").alias("size"),
        )
        min_similarity = self._least_similarity
        is_candidate = F.col("shared") * (1 + min_similarity) >= min_similarity * (
            F.col("total") + F.col("lightest")
        )
        joined = members.join(materialize(buckets.filter("size > 1")), "bucket")
        return joined.filter(is_candidate & (F.col("node") != F.col("pivot"))).select(
            "bucket", "node", "pivot"
        )

    def _links_to_pivots(self, members: DataFrame, vectors: DataFrame) -> DataFrame:
        def verify_pairs(batch: pa.RecordBatch) -> dict:
            is_similar = [
                weighted_jaccard(_unpack_vector(pair), _unpack_vector(pair["other"]))
                >= self._least_similarity
                for pair in batch.to_pylist()
            ]
            return {
                "src": batch["pivot"].filter(is_similar),
                "dst": batch["node"].filter(is_similar),
            }

        pivots = vectors.select(
            F.col("node").alias("pivot"), F.struct("shingles", "weights").alias("other")
        )
        pairs = (
            members.select("pivot", "node")
            .distinct()
            .join(vectors.select("node", "shingles", "weights"), "node")
        )
        return map_slices(
            pairs.join(pivots, "pivot"), verify_pairs, _EDGE_SCHEMA, sized_by="shingles"
        )

    def _links_across_classes(
        self, members: DataFrame, vectors: DataFrame
    ) -> DataFrame:
        """Return edges between the labels of clusters that have similar members in the same bucket.

        A bucket's members are hash-partitioned into chunks, with the chunks outside its largest cluster
        numbered first. A tile is a pair of chunks, at least one of which is outside the largest cluster.
        """
        mixed_buckets = (
            members.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                F.expr("max(struct(count, label)).label AS largest"),
                F.expr(
                    f"ceil((sum(count) - max(count)) / {self.tile_size}) AS outside"
                ),
                F.expr(f"ceil(max(count) / {self.tile_size}) AS inside"),
            )
            .filter("outside > 0")
        )
        chunked = members.join(materialize(mixed_buckets), "bucket").selectExpr(
            "bucket",
            "node",
            "label",
            "if(label = largest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside)) AS chunk",
            "explode(sequence(0, if(label = largest, outside, outside + inside) - 1)) AS partner",
        )
        tiles = chunked.join(
            vectors.select("node", *_VECTOR_COLUMNS), "node"
        ).selectExpr(
            "bucket",
            "least(chunk, partner) AS low",
            "greatest(chunk, partner) AS high",
            "chunk",
            "label",
            *_VECTOR_COLUMNS,
        )
        return map_groups(
            tiles, ("bucket", "low", "high"), self._link_tile, _EDGE_SCHEMA
        )

    def _link_tile(self, tile: Iterator[dict]) -> Iterator[tuple[int, int]]:
        """Yield edges between clusters that match across the tile's two chunks, skipping those already connected."""
        members = list(tile)
        labels, total, shared = (
            np.array([row[name] for row in members])
            for name in ("label", "total", "shared")
        )
        is_pending = np.array([row["chunk"] == row["high"] for row in members])
        for i, row in enumerate(members):
            if row["chunk"] != row["low"]:
                continue
            is_pending[i] = False
            max_overlap = np.minimum(shared, shared[i])
            is_candidate = max_overlap >= self._least_similarity * (
                total + total[i] - max_overlap
            )
            for j in np.flatnonzero(is_pending & is_candidate & (labels != labels[i])):
                if labels[j] == labels[i]:
                    continue
                if (
                    weighted_jaccard(_unpack_vector(row), _unpack_vector(members[j]))
                    >= self._least_similarity
                ):
                    yield row["label"], members[j]["label"]
                    labels[labels == labels[j]] = labels[i]


def _unpack_vector(vector: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(vector["shingles"], SHINGLE), np.frombuffer(
        vector["weights"], WEIGHT
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "label"), "label", "left")
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )
