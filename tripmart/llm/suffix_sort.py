"""Build the suffix and LCP arrays of one shard by induced sorting in external memory.

The algorithm follows Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory",
2013. A leftmost S-type (LMS) suffix, or valley, is smaller than both its neighbours in the text. Given the
sorted LMS suffixes, one ascending and one descending sweep induce the order of all other suffixes: each
suffix popped from a priority queue pushes its left neighbour. The LMS suffixes are sorted by naming the LMS
substrings (stretches) between them by rank and recursing on the reduced string of names. Queue items pack
a suffix's position and its longest common prefix (LCP) with the previous suffix, and both are propagated
through the sweeps and up the recursion.

Queues and arrays are disk-backed. Only a few blocks and some per-block metadata are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import run_bounds
from tripmart.llm.spill import BucketQueue, SpillStorage

_LCP_BITS = 16
MAX_LCP = 2**_LCP_BITS - 2
_UNKNOWN_LCP = MAX_LCP + 1
_COMPARED_BYTES = 48

# Positions and their LCP values. Sweep results add a mask marking suffixes that are seeds rather than induced.
Suffixes = tuple[np.ndarray, np.ndarray]
SweepResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, disk: SpillStorage
) -> Iterator[Suffixes]:
    """Yield blocks of the suffixes of ``text`` in descending order, with LCP values capped at ``max_lcp``.

    Symbols must be less than ``alphabet_size``. The text must end with a unique 0 sentinel, whose suffix is omitted.
    """
    if len(text) > 1:
        level = _RecursionLevel(text, alphabet_size, disk)
        for positions, lcps, _ in level.induce(level.sorted_valleys(max_lcp), max_lcp):
            yield positions, lcps


class _RecursionLevel:
    """The text at one recursion level, with its symbols grouped into buckets that serve as queue priorities.

    A bucket holds either one frequent symbol, whose suffixes are streamed, or several totalling at most two blocks.
    """

    def __init__(self, text: np.ndarray, alphabet_size: int, disk: SpillStorage):
        self._text, self._disk = text, disk
        counts = disk.array(alphabet_size, np.int64)
        for block in disk.blocks(len(text)):
            np.add.at(counts, text[block], 1)
        self._bucket_of = disk.array(alphabet_size, np.int32)
        self._is_streamed = []
        offset, prev_slot = 0, -1
        for block in disk.blocks(alphabet_size):
            sizes = counts[block]
            slots = (offset + np.cumsum(sizes) - sizes) // disk.block
            is_frequent = sizes > disk.block
            starts_bucket = is_frequent | (np.diff(slots, prepend=prev_slot) > 0)
            self._bucket_of[block] = (
                len(self._is_streamed) - 1 + np.cumsum(starts_bucket)
            )
            self._is_streamed += is_frequent[starts_bucket].tolist()
            offset = offset + sizes.sum()
            prev_slot = slots[-1]

    def sorted_valleys(self, max_lcp: int) -> Iterator[Suffixes]:
        """Yield LMS suffixes in ascending order. LCP values from the recursion count matching LMS substrings."""
        lms_positions = self._find_valleys()
        names, n_names = self._name_stretches(lms_positions)
        if n_names < len(names):
            # Each LMS substring spans at least two symbols, so the LCP cap can be halved.
            ranked = self._reverse(
                sort_suffixes(names, n_names, -(-max_lcp // 2), self._disk)
            )
        else:
            order = self._disk.array(n_names, np.int64)
            for block in self._disk.blocks(n_names):
                order[names[block]] = np.arange(block.start, block.stop)
            ranked = (
                (order[block], np.zeros_like(order[block]))
                for block in self._disk.blocks(n_names, start=1)
            )
        prev_pos = lms_positions[-1]
        yield np.array([prev_pos]), np.array([0])
        for lms_indices, name_lcps in ranked:
            positions = lms_positions[lms_indices]
            known_lcps = lms_positions[lms_indices + name_lcps] - positions
            yield positions, self._common_prefix(
                _shift_right(positions, prev_pos), positions, known_lcps, max_lcp
            )
            prev_pos = positions[-1]

    def induce(
        self, lms_suffixes: Iterable[Suffixes], max_lcp: int
    ) -> Iterator[SweepResult]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        ascending = self._sweep(lms_suffixes, 1, max_lcp)
        induced = (
            (positions[~is_seed], lcps[~is_seed])
            for positions, lcps, is_seed in ascending
        )
        return self._sweep(self._reverse(induced), -1, max_lcp)

    def _find_valleys(self) -> np.ndarray:
        text = self._text
        lms_positions = self._disk.array(len(self._text) // 2 + 1, np.int64)
        count = 0
        run_starts = np.empty(0, np.int64)
        for block in self._disk.blocks(len(text) - 1):
            run_starts = np.append(
                run_starts[-1:],
                np.flatnonzero(text[block] != text[1:][block]) + block.start + 1,
            )
            is_descent = text[run_starts] < text[run_starts - 1]
            block_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        lms_positions[count] = len(text) - 1
        return lms_positions[: count + 1]

    def _name_stretches(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank. Inducing from unsorted LMS suffixes sorts the substrings."""
        text, disk = self._text, self._disk
        dtype = np.min_scalar_type(len(lms_positions))
        lms_index_at = disk.array(len(text) // 2 + 1, dtype)
        names = disk.array(len(lms_positions), dtype)
        for block in disk.blocks(len(lms_positions)):
            lms_index_at[lms_positions[block] // 2] = np.arange(block.start, block.stop)
        seeds = (
            (lms_positions[block], np.zeros_like(lms_positions[block]))
            for block in disk.blocks(len(lms_positions))
        )
        prev_pos = lms_positions[-1]
        prev_length = 1
        max_name = 0
        for positions, _, is_seed in self.induce(seeds, 0):
            positions = positions[~is_seed]
            positions = positions[text[positions - 1] > text[positions]]
            if len(positions):
                lms_indices = lms_index_at[positions // 2]
                lengths = lms_positions[lms_indices + 1] - positions + 1
                max_lcps = np.where(
                    lengths == _shift_right(lengths, prev_length), lengths, 0
                )
                differs = (
                    self._common_prefix(
                        _shift_right(positions, prev_pos), positions, 0, max_lcps
                    )
                    < lengths
                )
                names[lms_indices] = max_name + np.cumsum(differs)
                prev_pos = positions[-1]
                prev_length = lengths[-1]
                max_name = max_name + int(differs.sum())
        # Reverse the names, which were assigned in descending order. The sentinel keeps the name 0.
        for block in disk.blocks(len(lms_positions) - 1):
            names[block] = max_name - names[block] + 1
        return names, max_name + 1

    def _sweep(
        self, seeds: Iterable[Suffixes], direction: int, max_lcp: int
    ) -> Iterator[SweepResult]:
        """Yield ``seeds`` and the suffixes they induce in ascending order, or descending if ``direction`` is -1."""
        text = self._text
        n_buckets = len(self._is_streamed)
        lcp_tracker = _InducedLcps(
            self._disk.array(len(self._bucket_of), np.int64), max_lcp
        )
        prev_pos, prev_is_seed = len(text) - 1, True
        with closing(BucketQueue(self._disk, 2 * n_buckets)) as queue:
            # In bucket b, induced suffixes get priority 2b, and seeds, which come after them, get 2b + 1.
            for positions, lcps in seeds:
                buckets = self._bucket_of[text[positions]]
                order = _stable_argsort(buckets)
                queue.push(2 * buckets[order] + 1, _pack(positions, lcps)[order])
            for bucket in range(n_buckets)[::direction]:
                for positions, lcps, is_seed in self._take(queue, bucket, direction):
                    inducers = np.flatnonzero(
                        self._induces(positions, is_seed, direction)
                    )
                    symbols = text[positions[inducers] - 1]
                    if not self._is_streamed[bucket]:
                        in_other_bucket = self._bucket_of[symbols] != bucket
                        inducers, symbols = (
                            inducers[in_other_bucket],
                            symbols[in_other_bucket],
                        )
                    order = _stable_argsort(symbols)
                    inducers, symbols = inducers[order], symbols[order]
                    induced_lcps = 0
                    if max_lcp:
                        stale = np.flatnonzero(
                            (lcps == _UNKNOWN_LCP)
                            | is_seed & ~_shift_right(is_seed, prev_is_seed)
                        )
                        predecessors = _shift_right(positions, prev_pos)[stale]
                        lcps[stale] = self._common_prefix(
                            predecessors, positions[stale], 0, max_lcp
                        )
                        induced_lcps = lcp_tracker.advance(lcps, inducers, symbols)
                    queue.push(
                        2 * self._bucket_of[symbols],
                        _pack(positions[inducers] - 1, induced_lcps),
                    )
                    prev_pos, prev_is_seed = positions[-1], is_seed[-1]
                    yield positions, lcps, is_seed

    def _take(
        self, queue: BucketQueue, bucket: int, direction: int
    ) -> Iterator[SweepResult]:
        """Drain a bucket and yield its suffixes in their final order."""
        blocks = (
            (*_unpack(items), np.full(len(items), is_seed))
            for is_seed in (False, True)
            for items in queue.drain(2 * bucket + is_seed)
        )
        if self._is_streamed[bucket]:
            yield from blocks
        elif queued := list(blocks):
            yield self._induce_within(
                bucket, direction, *map(np.concatenate, zip(*queued))
            )

    def _induce_within(
        self,
        bucket: int,
        direction: int,
        positions: np.ndarray,
        lcps: np.ndarray,
        is_seed: np.ndarray,
    ) -> SweepResult:
        """Sort a small bucket's queued suffixes together with all suffixes they induce in the same bucket.

        For each symbol, suffixes induced from earlier buckets come first, then those induced within this
        bucket in inducer order (resolved all at once by pointer doubling), and finally the seeds.
        """
        text, n_queued = self._text, len(positions)
        frontiers = [positions]
        parent_chunks = [np.arange(n_queued)]
        frontier_is_seed = is_seed
        offset = 0
        while len(frontier := frontiers[-1]):
            in_bucket = np.flatnonzero(self._bucket_of[text[frontier - 1]] == bucket)
            inducers = in_bucket[
                self._induces(
                    frontier[in_bucket], frontier_is_seed[in_bucket], direction
                )
            ]
            frontiers.append(frontier[inducers] - 1)
            parent_chunks.append(offset + inducers)
            frontier_is_seed = np.zeros(len(inducers), bool)
            offset = offset + len(frontier)
        positions = np.concatenate(frontiers)
        parent = np.concatenate(parent_chunks)
        count = len(positions)
        kinds = np.append(2 * is_seed, np.ones(len(positions) - n_queued, int))

        keys = 3 * direction * text[positions].astype(np.int64) + kinds
        order = _stable_argsort(keys - keys.min())
        rank = np.empty(count, np.int64)
        tied = np.arange(n_queued, count)
        rank[order] = np.arange(count)
        rank[tied] = np.searchsorted(keys[order], keys[tied])
        while len(tied):
            keys = rank[tied] * count + rank[parent[tied]]
            key_order = np.argsort(keys)
            tied, keys = tied[key_order], keys[key_order]
            group_starts = np.searchsorted(keys, keys)
            rank[tied] += group_starts - np.searchsorted(keys, rank[tied] * count)
            parent[n_queued:] = parent[parent[n_queued:]]
            tied = tied[np.bincount(group_starts)[group_starts] > 1]
        order[rank] = np.arange(count)
        return (
            positions[order],
            np.append(lcps, np.full(count - n_queued, _UNKNOWN_LCP))[order],
            kinds[order] == 2,
        )

    def _induces(
        self, positions: np.ndarray, is_seed: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return a mask of the suffixes whose left neighbour comes later in this sweep."""
        left = self._text[positions - 1]
        current = self._text[positions]
        return (
            (left > current if direction > 0 else left < current)
            | (left == current) & ~is_seed
        ) & (positions > 0)

    def _reverse(self, suffixes: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Yield the suffixes in reverse order, realigning each LCP value to the new predecessor."""
        items = self._disk.array(len(self._text) + 1, np.int64)
        count = 0
        for positions, lcps in suffixes:
            items[count : count + len(positions)] = _pack(positions, lcps)
            count += len(positions)
        reversed_items = items[count::-1]
        for block in self._disk.blocks(count):
            yield reversed_items[1:][block] >> _LCP_BITS, reversed_items[
                block
            ] & _UNKNOWN_LCP

    def _common_prefix(
        self,
        left_pos: np.ndarray,
        right_pos: np.ndarray,
        known_lcps: np.ndarray | int,
        max_lcps: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, capped at ``max_lcps``, skipping the first ``known_lcps`` symbols."""
        lcps = np.zeros_like(left_pos) + known_lcps
        max_lcps = np.broadcast_to(max_lcps, left_pos.shape)
        active = np.flatnonzero((lcps < max_lcps) & (left_pos != right_pos))
        while len(active):
            left = left_pos[active] + lcps[active]
            right = right_pos[active] + lcps[active]
            width = min(
                _COMPARED_BYTES // self._text.itemsize,
                len(self._text) - max(left.max(), right.max()),
            )
            windows = sliding_window_view(self._text, width)
            differs = windows[left] != windows[right]
            first_mismatch = differs.argmax(axis=1)
            has_mismatch = differs[np.arange(len(first_mismatch)), first_mismatch]
            lcps[active] += np.where(has_mismatch, first_mismatch, width)
            active = active[~has_mismatch & (lcps[active] < max_lcps[active])]
        return np.minimum(lcps, max_lcps)


class _InducedLcps:
    """Tracks LCPs of induced suffixes with the same first symbol: 1 plus the minimum LCP between their inducers."""

    def __init__(self, last_inducer: np.ndarray, max_lcp: int):
        # Both arrays hold 1-based ranks: of the last inducer for each symbol, and of the last LCP <= each value.
        self._last_inducer = last_inducer
        self._last_at_most = np.zeros(max_lcp + 1, np.int64)
        self._max_lcp, self._passed = max_lcp, 0

    def advance(
        self, lcps: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a block and return the induced suffixes' LCP values. ``inducers`` must be sorted by ``symbols``."""
        bounds = run_bounds(symbols)
        starts = np.roll(inducers, 1) + 1
        run_starts, run_ends = bounds[:-1], bounds[1:] - 1
        starts[run_starts] = 0
        min_lcps = _range_minima(lcps, starts, inducers + 1)
        prev_ranks = self._last_inducer[symbols[run_starts]]
        min_since_prev = np.searchsorted(self._last_at_most, prev_ranks, "right")
        min_lcps[run_starts] = np.where(
            prev_ranks > 0, np.minimum(min_lcps[run_starts], min_since_prev), -1
        )

        self._last_inducer[symbols[run_ends]] = self._passed + inducers[run_ends] + 1
        last_ranks = np.searchsorted(
            np.minimum.accumulate(lcps[::-1])[::-1],
            np.arange(self._max_lcp + 1),
            "right",
        )
        self._last_at_most = np.where(
            last_ranks > 0, self._passed + last_ranks, self._last_at_most
        )
        self._passed += len(lcps)
        return np.minimum(min_lcps + 1, self._max_lcp)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), np.uint16)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(stops - starts)[1] - 1
    return np.minimum(
        table[levels, starts], table[levels, stops - (1 << levels)]
    ).astype(np.int64)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of small non-negative keys, several times faster than a stable ``argsort``."""
    index_bits = len(keys).bit_length()
    return (
        np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
        & (1 << index_bits) - 1
    )


def _shift_right(values: np.ndarray, fill_value: int | bool) -> np.ndarray:
    return np.append(fill_value, values[:-1])


def _pack(positions: np.ndarray, lcps: np.ndarray | int) -> np.ndarray:
    return positions << _LCP_BITS | lcps


def _unpack(items: np.ndarray) -> Suffixes:
    return items >> _LCP_BITS, items & _UNKNOWN_LCP
