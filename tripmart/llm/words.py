"""Split batches of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tripmart.llm.arrays import (
    GOLDEN_RATIO,
    lengths_to_bounds,
    eight_byte_view,
    mix64,
    concat_ranges,
)

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words:
    """The words in a batch of UTF-8 texts, indexed consecutively across the batch.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Text ``t``
    spans word indices ``[bounds[t], bounds[t + 1])``, and ``owners`` maps each word to its text index.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
        self._text_starts = 1 + lengths_to_bounds([len(text) + 1 for text in texts])
        is_word_byte = np.frombuffer(self._data, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash_words()

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        count = max(len(self.hashes) - size + 1, 0)
        ngram_hashes = self.hashes[:count].copy()
        for offset in range(1, size):
            ngram_hashes *= GOLDEN_RATIO
            ngram_hashes += self.hashes[offset : offset + count]
        return mix64(ngram_hashes)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``size`` words that do not cross a text boundary."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``[start, stop)``."""
        return (
            self._data[self._starts[start] : self._ends[stop - 1]].split()
            if start < stop
            else []
        )

    def byte_span(self, start: int, stop: int) -> tuple[int, int]:
        """Return the start and end byte offsets of words ``[start, stop)`` within their text."""
        text_start = self._text_starts[self.owners[start]]
        return int(self._starts[start] - text_start), int(
            self._ends[stop - 1] - text_start
        )

    def _hash_words(self) -> np.ndarray:
        chunks = eight_byte_view(self._data)
        lengths = self._ends - self._starts
        hashes = mix64(chunks[self._starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tails = (
            chunks[self._starts[word_idx] + offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tails) + offsets.view(np.uint64)))
        return hashes
