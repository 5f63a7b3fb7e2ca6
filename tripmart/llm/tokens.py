"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripmart.llm.arrays import lengths_to_bounds, from_blobs, concat_ranges, to_blobs
from tripmart.llm.corpus import text_bytes
from tripmart.llm.tasks import map_slices

TOKEN_ID = np.dtype("<u4")

_MAX_CACHE_BYTES = 96 * 2**20
_ENTRY_OVERHEAD_BYTES = 120

# UTF-8 lead bytes that cannot start whitespace. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_VISIBLE_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Encode each text, append ``eos_id``, and split into pieces of ``max_tokens``; the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset), ``length`` and ``ids`` as little-endian
    uint32 values. A null or empty text produces one piece containing only ``eos_id``. Every row is encoded,
    regardless of its ``doc_id``. The tokenizer file is read on the driver and broadcast to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs_df.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids, bounds = _load_encoder(definition.value).encode(batch["text"].to_pylist())
        ids = np.insert(ids, bounds[1:], eos_id)
        n_tokens = np.diff(bounds) + 1
        n_pieces = -(-n_tokens // max_tokens)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece) * max_tokens
        length = np.minimum(stop, max_tokens)
        metadata = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece,
            "start": stop - length,
            "length": length,
        }
        return metadata | {"ids": to_blobs(ids, lengths_to_bounds(length))}

    input_df = docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(input_df, tokenize_batch, schema, slice_bytes=2**22)


class CachingEncoder:
    """A tokenizer wrapper that encodes each distinct word once and stores the ids in a size-bounded cache.

    A byte-level tokenizer never merges across pre-tokenization boundaries, so a text's token ids are the
    concatenation of its words' ids. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _splits_at_words(tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and per-text offsets, without adding special tokens."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(data, is_boundary)] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_blobs(data, bounds).dictionary_encode()
        encoded = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(bounds, text_bounds), encoded.take(words.indices)
        )
        return from_blobs(pc.binary_join(ids_by_text, b""), TOKEN_ID)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            ids = self._tokenizer.encode(
                words[index].decode(errors="replace"), add_special_tokens=False
            ).ids
            encoded[index] = self._known[words[index]] = struct.pack(
                f"<{len(ids)}I", *ids
            )
            self._known_bytes += _entry_bytes(words[index], encoded[index])
        # Evict the newest entries first, since frequent words tend to be cached early.
        if self._known_bytes > _MAX_CACHE_BYTES:
            while self._known_bytes > 0.9 * _MAX_CACHE_BYTES:
                self._known_bytes -= _entry_bytes(*self._known.popitem())
        return encoded


def _entry_bytes(word: bytes, ids: bytes) -> int:
    return len(word) + len(ids) + _ENTRY_OVERHEAD_BYTES


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(Tokenizer.from_str(definition))


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n.,") for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of the wider context.

    These are before a word's leading space, on both sides of a single newline, and between a letter and a
    period or comma.
    """
    inner = data[1:-1]
    spaces, newlines = (
        np.flatnonzero(inner == ord(" ")) + 1,
        np.flatnonzero(inner == ord("\n")) + 1,
    )
    spaces, newlines = (
        pos[_IS_VISIBLE_START_BYTE[data[pos + 1]] & ~is_text_start[pos + 1]]
        for pos in (spaces, newlines)
    )
    newlines = newlines[(data[newlines - 1] > 0x20) & (data[newlines - 1] < 0x80)]
    punctuation = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
    return np.concatenate(
        [spaces, newlines, newlines + 1, punctuation[_IS_LETTER[data[punctuation - 1]]]]
    )
