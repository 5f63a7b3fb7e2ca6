"""Remove long byte strings repeated anywhere in a corpus (exact substring deduplication with suffix arrays).

A corpus-wide suffix array is too large for one machine, and arbitrary sharding would miss cross-shard
duplicates. Each window is therefore routed by its anchor (minimizer), the minimum hash over its fixed-length
substrings: identical windows have the same anchor and end up in the same shard. Windows with a unique anchor
cannot repeat and are filtered out, adjacent windows with the same routing key are merged into a passage, and
identical passages are deduplicated. Within a shard, a window is repeated if its suffix has a longest common
prefix (LCP) of at least the window length with an adjacent entry in the suffix array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    GOLDEN_RATIO,
    eight_byte_view,
    mix64,
    run_bounds,
    sliding_window_argmin,
)
from tripmart.llm.bloom import bloom_filter_join
from tripmart.llm.corpus import (
    DOC_KEY_SCHEMA,
    covered_length,
    with_doc_key,
    merge_spans,
)
from tripmart.llm.passages import find_shared_passages
from tripmart.llm.spill import SpillStorage
from tripmart.llm.suffix_sort import MAX_LCP, sort_suffixes
from tripmart.llm.tasks import map_groups, map_slices, materialize
from tripmart.sources import files
from tripmart.sources.scratch import get_checkpoint_folder

_SCAN_WINDOWS = 2**16
_PASSAGE_WINDOWS = 4096
# Anchors that occur more often than this get a dedicated routing key, to limit skew on shared keys.
_COMMON_ANCHOR_THRESHOLD = 512

# Suffix array alphabet: the end-of-shard sentinel, the passage separator, then the byte values.
_END = np.uint16(0)
_BORDER = np.uint16(1)
_FIRST_BYTE = np.uint16(2)


@dataclass(frozen=True)
class RepeatRemover:
    """Remove every byte covered by a substring of length ``window_bytes`` that also occurs at another position.

    Shards hold about ``shard_bytes``. A skewed routing key with more than ``max_route_bytes`` of distinct
    passages (e.g. at the edges of boilerplate found in a third of all documents) falls back to counting
    individual windows. Only ``window_bytes`` affects the result.

    Shards are sorted ``block_items`` suffixes at a time and spill to ``spill_folder``, which defaults to the
    shared checkpoint folder. If that is on storage that cannot be mounted, each task keeps one shard's files
    in memory, so in that case set ``spill_folder`` before increasing either size limit.
    """

    window_bytes: int = 400
    shard_bytes: int = 2**20
    max_route_bytes: int = 2**24
    block_items: int = 2**15
    spill_folder: str | None = None

    def __post_init__(self) -> None:
        if not 8 <= self.window_bytes <= MAX_LCP:
            raise ValueError(f"window_bytes must lie between 8 and {MAX_LCP}")

    def remove(self, docs: DataFrame, passage_words: int | None = None) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, maximal removed ``spans`` and ``kept`` bytes.

        Texts are processed as UTF-8 bytes, so a removal may split a multi-byte character. All occurrences are
        removed, including the first. They may overlap or be in the same text, but never cross a document boundary.
        A duplicate row counts as another occurrence. Null, empty and other texts shorter than a window are unchanged.

        If ``passage_words`` is set, a ``shares_passage`` column flags texts that share that many consecutive words
        with another row, ignoring case and punctuation. This also catches passages too short to be removed.
        """
        texts = with_doc_key(docs)
        storage = self._disk(docs.sparkSession)
        passages = materialize(self._passages(texts, self._routed_stretches(texts)))
        repeats = passages.select("doc", "offset", "digest").join(
            self._repeats_in_passages(passages, storage), "digest"
        )
        spans = merge_spans(
            repeats.selectExpr("doc", "offset + start AS start", "offset + end AS end")
        )
        flag_cols = []
        if passage_words:
            flagged_docs = find_shared_passages(texts, passage_words).withColumn(
                "shares_passage", F.lit(True)
            )
            spans = spans.join(flagged_docs, "doc", "full")
            flag_cols.append(F.isnotnull("shares_passage").alias("shares_passage"))

        retained_segments = F.zip_with(
            F.array_prepend("spans.end", 0),
            F.array_append("spans.start", F.length("text")),
            lambda start, end: F.col("text")
            .substr(start + 1, end - start)
            .cast("string"),
        )
        return bloom_filter_join(texts, spans, "doc").select(
            F.col("doc.id").alias("doc_id"),
            F.length("text").cast("long").alias("n_bytes"),
            covered_length("spans").alias("n_removed"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce(
                F.array_join(retained_segments, "").cast("binary"), "text"
            ).alias("kept"),
            *flag_cols,
        )

    def _disk(self, spark: SparkSession) -> SpillStorage:
        return SpillStorage(
            self.spill_folder
            or files.get_local_path(spark, get_checkpoint_folder(spark)),
            self.block_items,
        )

    def _routed_stretches(self, texts: DataFrame) -> DataFrame:
        """Return ``stretches`` per ``doc``: ranges of window starts with a repeated anchor, and their routing keys.

        The routing key is derived from the anchor's first location. Duplicate texts therefore assign long
        runs of windows the same key instead of being split into many overlapping fragments.
        """
        anchors = materialize(
            map_slices(
                texts,
                self._find_anchors,
                f"{DOC_KEY_SCHEMA}, anchor bigint, start int, end int, count int",
            )
        )
        location_expr = f"shiftleft(xxhash64(doc), 20) + start DIV {_PASSAGE_WINDOWS}"
        routes = (
            anchors.groupBy("anchor")
            .agg(
                F.sum("count").alias("count"), F.expr(f"min({location_expr}) AS place")
            )
            .filter("count > 1")
            .selectExpr(
                "anchor",
                f"if(count > {_COMMON_ANCHOR_THRESHOLD}, anchor, place) AS route",
            )
        )
        routed = bloom_filter_join(anchors, routes, "anchor", keep_unlisted=False)
        return routed.groupBy("doc").agg(
            F.expr("sort_array(collect_set(array(start, end, route))) AS stretches")
        )

    def _find_anchors(self, batch: pa.RecordBatch) -> dict:
        """Find the anchor runs in each text. Long texts are scanned in overlapping chunks to bound memory use."""
        runs = [np.empty((5, 0), np.int64)]
        for row, text in enumerate(batch["text"].to_pylist()):
            for offset in range(0, len(text) - self.window_bytes + 1, _SCAN_WINDOWS):
                anchors, bounds, counts = self._runs(
                    text[offset : offset + _SCAN_WINDOWS + self.window_bytes - 1]
                )
                runs.append(
                    [
                        np.full(len(anchors), row),
                        anchors,
                        offset + bounds[:-1],
                        offset + bounds[1:],
                        counts,
                    ]
                )
        rows, *columns = np.concatenate(runs, axis=1)
        return dict(
            zip(("anchor", "start", "end", "count"), columns),
            doc=batch["doc"].take(rows),
        )

    def _runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group consecutive windows by anchor; return each run's anchor, bounds and anchor occurrence count."""
        anchor_bytes = max(8, 2 ** int(math.log2(self.window_bytes / 2)))
        hashes = mix64(eight_byte_view(text))
        hashed_bytes = 8
        while hashed_bytes < anchor_bytes:
            hashes = (
                hashes[:-hashed_bytes] * (GOLDEN_RATIO + 2 * hashed_bytes)
                + hashes[hashed_bytes:]
            )
            hashed_bytes *= 2
        anchor_positions = sliding_window_argmin(
            hashes, self.window_bytes - anchor_bytes + 1
        )
        window_bounds = run_bounds(anchor_positions)
        anchors = hashes[anchor_positions[window_bounds[:-1]]].view(np.int64)
        anchor_bounds = run_bounds(anchors)
        return (
            anchors[anchor_bounds[:-1]],
            window_bounds[anchor_bounds],
            np.diff(anchor_bounds),
        )

    def _passages(self, texts: DataFrame, routed_ranges: DataFrame) -> DataFrame:
        """Extract the passage for each run of windows sharing a routing key, with its ``offset`` and ``digest``."""

        def extract_passages(batch: pa.RecordBatch) -> dict:
            passages = []
            for row, (text, ranges) in enumerate(
                zip(batch["text"].to_pylist(), batch["stretches"].to_pylist())
            ):
                for range_start, range_end, route in _merge_adjacent_ranges(ranges):
                    for start in range(range_start, range_end, _PASSAGE_WINDOWS):
                        end = (
                            min(start + _PASSAGE_WINDOWS, range_end)
                            + self.window_bytes
                            - 1
                        )
                        passages.append((row, start, route, text[start:end]))
            rows, *columns = zip(*passages)
            return dict(
                zip(("offset", "route", "passage"), columns),
                doc=batch["doc"].take(list(rows)),
            )

        candidates = bloom_filter_join(texts, routed_ranges, "doc", keep_unlisted=False)
        passages = map_slices(
            candidates,
            extract_passages,
            f"{DOC_KEY_SCHEMA}, offset int, route bigint, passage binary",
        )
        return passages.withColumn("digest", F.unhex(F.sha2("passage", 256)))

    def _repeats_in_passages(
        self, passages: DataFrame, storage: SpillStorage
    ) -> DataFrame:
        """Return the repeated spans (``start``, ``end``) in each distinct passage, keyed by ``digest``."""
        distinct = materialize(
            passages.groupBy("route", "digest", "passage").agg(
                F.count("*").alias("copies")
            )
        )
        # Skip routing keys where every passage has an exact duplicate: those passages are removed in full.
        stats = distinct.groupBy("route").agg(
            F.sum(F.length("passage")).alias("load"), F.min("copies").alias("fewest")
        )
        stats = materialize(
            stats.filter("fewest = 1").withColumn(
                "crowded", F.col("load") > self.max_route_bytes
            )
        )
        n_shards = (
            1
            + (stats.filter("NOT crowded").agg(F.sum("load")).first()[0] or 0)
            // self.shard_bytes
        )

        shards = distinct.join(stats.filter("NOT crowded"), "route").select(
            F.pmod(F.xxhash64("route"), F.lit(n_shards)).alias("shard"),
            "digest",
            "passage",
        )
        shard_spans = map_groups(
            shards,
            ["shard"],
            partial(self._search, storage),
            "digest binary, start int, end int",
        )
        skewed_spans = self._count_windows(
            distinct.join(stats.filter("crowded"), "route")
        )
        full_spans = distinct.filter("copies > 1").selectExpr(
            "digest", "0 AS start", "length(passage) AS end"
        )
        return materialize(shard_spans).union(skewed_spans).union(full_spans)

    def _search(
        self, storage: SpillStorage, shard: Iterator[dict]
    ) -> Iterator[tuple[bytes, int, int]]:
        """Build a suffix array over a shard's passages and yield the spans covered by repeated windows."""
        passages = []
        with storage.file() as file:
            for row in shard:
                file.write(
                    np.append(
                        np.frombuffer(row["passage"], np.uint8) + _FIRST_BYTE, _BORDER
                    )
                )
                passages.append((row["digest"], len(row["passage"])))
            file.write(_END)
            text = np.asarray(np.memmap(file, np.uint16, "r"))

        is_repeated = storage.array(len(text), bool)
        prev_position = 0
        for positions, lcps in sort_suffixes(
            text, 256 + int(_FIRST_BYTE), self.window_bytes, storage
        ):
            matches = np.flatnonzero(lcps == self.window_bytes)
            is_repeated[positions[matches]] = is_repeated[
                np.append(prev_position, positions)[matches]
            ] = True
            prev_position = positions[-1]

        offset = 0
        for digest, length in passages:
            mask = is_repeated[offset : offset + length - self.window_bytes + 1]
            for start, stop in (
                np.flatnonzero(np.diff(mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                yield digest, start, stop + self.window_bytes - 1
            offset += length + 1

    def _count_windows(self, passages: DataFrame) -> DataFrame:
        starts_expr = (
            f"explode(sequence(0, length(passage) - {self.window_bytes})) AS start"
        )
        windows = passages.selectExpr("digest", "passage", starts_expr).selectExpr(
            "digest",
            "start",
            f"unhex(sha2(substring(passage, start + 1, {self.window_bytes}), 256)) AS window",
        )
        # Boilerplate windows skew this join, and AQE can only split it if the counts are materialized.
        repeated = windows.join(
            materialize(windows.groupBy("window").count().filter("count > 1")), "window"
        )
        spans = merge_spans(
            repeated.selectExpr(
                "digest AS doc", "start", f"start + {self.window_bytes} AS end"
            )
        )
        return spans.select("doc", F.inline("spans"))


def _merge_adjacent_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """Merge adjacent ``[start, end, route]`` ranges with the same routing key. ``ranges`` must be sorted."""
    merged = ranges[:1]
    for start, end, route in ranges[1:]:
        if merged[-1][1:] == [start, route]:
            merged[-1][1] = end
        else:
            merged.append([start, end, route])
    return merged
