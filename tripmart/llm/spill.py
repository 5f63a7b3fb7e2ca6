"""Disk-backed arrays and priority queues for tasks whose data does not fit in memory."""

from __future__ import annotations

import mmap
import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from tripmart.llm.arrays import run_bounds


@dataclass(frozen=True)
class SpillStorage:
    """A spill directory and a block size, the number of items processed at a time.

    Spill files are anonymous, so they are cleaned up with the task even if its executor is killed. Without
    a ``folder`` they are backed by kernel memory (memfd), never by the system temp directory.
    """

    folder: str | None
    block: int = 2**16

    def file(self) -> BinaryIO:
        """Create an empty file that can be read, written and memory-mapped."""
        return (
            tempfile.TemporaryFile(dir=self.folder)
            if self.folder
            else open(os.memfd_create("spill"), "w+b")
        )

    def array(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array backed by a memory-mapped file."""
        with self.file() as file:
            file.truncate(max(length * np.dtype(dtype).itemsize, 1))
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype, length)

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        """Split the range ``[start, stop)`` into slices of at most one block."""
        return (
            slice(offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        )


class BucketQueue:
    """A priority queue of 64-bit items with small integer priorities, FIFO within each priority.

    Buffers a few blocks in memory and spills the rest to a file.
    """

    _BUFFERED_BLOCKS = 4

    def __init__(self, disk: SpillStorage, n_buckets: int):
        self._disk = disk
        self._file = disk.file()
        self._spilled: list[deque[tuple[int, int]]] = [
            deque() for _ in range(n_buckets)
        ]
        self._buffered: dict[int, list[bytes]] = {}
        self._buffered_bytes = 0

    def push(self, buckets: np.ndarray, items: np.ndarray) -> None:
        """Enqueue ``items`` with the priorities in ``buckets``. Most efficient when ``buckets`` is sorted."""
        bounds = run_bounds(buckets).tolist()
        for bucket, start, stop in zip(
            buckets[bounds[:-1]].tolist(), bounds, bounds[1:]
        ):
            self._buffered.setdefault(bucket, []).append(items[start:stop].tobytes())
        self._buffered_bytes += items.nbytes
        if (
            self._buffered_bytes
            > self._BUFFERED_BLOCKS * self._disk.block * items.itemsize
        ):
            for bucket, chunks in self._buffered.items():
                self._spilled[bucket].append(
                    (self._file.tell(), self._file.write(b"".join(chunks)))
                )
            self._file.flush()
            self._buffered, self._buffered_bytes = {}, 0

    def drain(self, bucket: int) -> Iterator[np.ndarray]:
        """Dequeue a bucket's items in blocks, including any pushed during iteration."""
        while self._spilled[bucket] or bucket in self._buffered:
            if self._spilled[bucket]:
                offset, size = self._spilled[bucket].popleft()
                content = os.pread(self._file.fileno(), size, offset)
            else:
                content = b"".join(self._buffered.pop(bucket))
                self._buffered_bytes -= len(content)
            items = np.frombuffer(content, np.int64)
            yield from (items[block] for block in self._disk.blocks(len(items)))

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        self._file.close()
