"""Tests for tokenization against the reference tokenizer, and for packing via linear search and round-trip checks."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    assert_rows_equal,
    read_rows,
)
from tests.support import collect_sorted_rows, table
from tripmart.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from tripmart.llm.queries import TOKENIZER, packed_pieces
from tripmart.llm.tokens import (
    TOKEN_ID,
    CachingEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)


def reference_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], TOKEN_ID
        )
        for piece, (start, stop) in enumerate(
            pairwise([0, *range(len(token_ids), 0, -max_tokens)[::-1]])
        ):
            yield doc_id, piece, start, stop - start, token_ids[start:stop].tobytes()


def get_sequence_lengths(packed_df) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(6)
    fragments = [
        *" \n\t\r.,'!1aé😀\x00\x1c\x85\xa0\u1680\u2003\u3000",
        "  ",
        "\n\n",
        "'s",
        "re",
        "The",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(6000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    token_ids, offsets = CachingEncoder(tokenizer).encode(
        [text.encode() for text in texts]
    )
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert (
            token_ids[start:stop].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    sequence_lengths = defaultdict(int)
    for length in rng.choices(range(1, capacity + 1), k=1500):
        expected_offset = max(
            (used for used in sequence_lengths.values() if used + length <= capacity),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == expected_offset
        sequence_lengths[sequence_id] += length


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = (
        edge_case_documents()
        + [(size, generate_text(size, size)) for size in range(60)]
        + [(70, " a" * 63), (71, " a" * 64)]
    )
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), 2, 64
    )
    packed_df = pack_pieces(pieces, 64, pieces_per_shard=500)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked_pieces = [
        (
            *row[:4],
            bytes(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )
        for row in packed_df.collect()
    ]
    assert_rows_equal(unpacked_pieces, reference_pieces(rows, 64))
    assert max(get_sequence_lengths(packed_df)) == 64


def test_invalid_lengths_get_null_placement_and_extra_columns_are_preserved(spark):
    pieces = table(spark, "length int", [(None,), (0,), (4,), (4,), (9,)])
    packed_df = pack_pieces(
        pieces.withColumns(dict.fromkeys(("shard", "row", "offset"), F.lit("theirs"))),
        8,
    )
    expected_placements = [
        (None, None, None),
        (0, None, None),
        (4, 0, 0),
        (4, 0, 4),
        (9, None, None),
    ]
    assert collect_sorted_rows(packed_df) == [
        (length, "theirs", "theirs", *placement)
        for length, *placement in expected_placements
    ]


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), get_tokenizer_path(TOKENIZER), 2, 64
    )
    assert assemble_sequences(pack_pieces(pieces, 64)).collect() == []


def test_sample_data_packing_is_near_optimal(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    expected = reference_pieces(
        read_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    assert_rows_equal(
        (row[:5] for row in collect_sorted_rows(packed_df)),
        [(*row, zlib.crc32(token_bytes)) for *row, token_bytes in expected],
    )
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 1024 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 1024
    )
