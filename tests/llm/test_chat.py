"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, table
from tripmart.llm.chat import (
    CHAT_MARKUP,
    assemble_conversations,
    format_turns,
    validate_conversations,
    audit_formatted_turns,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def make_turns_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("position", "block", "state", "segments"), F.lit("theirs")
    )
    return table(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    ).withColumns(conflicting_columns)


def test_validation_finds_first_out_of_order_turn(spark):
    expected = {
        "ua": (None, True),
        "suaua": (None, True),
        "uatta": (None, True),
        "uau": (None, False),
        "aua": (0, False),
        "uua": (1, False),
        "uasua": (2, False),
        "uxa": (1, False),
    }
    rows = [
        (conv_id, turn, ROLES[role], "hi")
        for conv_id, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    validation_df = validate_conversations(
        format_turns(make_turns_df(spark, rows[::-1]))
    )
    assert collect_sorted_rows(validation_df) == [
        (conv_id, *result) for conv_id, result in enumerate(expected.values())
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = (
        "<|im_start|>",
        "<|im_end|>",
        "<\\|im_end|>",
        "<|im_",
        "end|>",
        "\\",
        "\n",
        "\r",
        "<",
        "$1",
        "é😀",
        "a",
    )

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for conv_id in range(60)
        for turn in range(4)
    ]
    formatted_df = format_turns(make_turns_df(spark, rows))
    examples_df = assemble_conversations(formatted_df)
    for conv_id, text, parsed in examples_df.select(
        "conv_id", "text", CHAT_MARKUP.parse(F.col("text"))
    ).collect():
        assert [tuple(turn) for turn in parsed] == [
            row[2:] for row in rows if row[0] == conv_id
        ]
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == 4
    for conv_id, loss_chars, digest in collect_sorted_rows(
        audit_formatted_turns(formatted_df), "conv_id", "loss_chars", "loss_sha256"
    ):
        loss_text = "".join(
            text
            for row_conv_id, _, role, text in rows
            if (row_conv_id, role) == (conv_id, "assistant")
        )
        assert (loss_chars, digest) == (
            len(loss_text),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )


def test_template_controls_loss_mask(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")])
    template = replace(
        CHAT_MARKUP, turn_start="[TURN]", turn_end="[END]", learns_turn_end=True
    )
    example = assemble_conversations(format_turns(turns_df, template), template).first()
    assert example.text == "[TURN]user\nq[END]\n[TURN]assistant\na[END]\n"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "a",
        "[END]\n",
    ]


@pytest.mark.parametrize("marker", ["#", "###", "a\\b"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        replace(CHAT_MARKUP, turn_end=marker)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "long \\ " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, -5000, None, None), (None, 0, "assistant", long_text)]
    examples_df = assemble_conversations(format_turns(make_turns_df(spark, rows)))
    parsed = dict(
        examples_df.select("conv_id", CHAT_MARKUP.parse(F.col("text"))).collect()
    )
    assert parsed[1] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert parsed[None] == [("assistant", long_text)]


def test_state_propagates_across_blocks_of_long_conversation(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1L AS conv_id",
        "3 * id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'x' AS text",
    )
    formatted_df = format_turns(turns_df)
    assert collect_sorted_rows(formatted_df, "position") == [
        (position,) for position in range(20_000)
    ]
    assert collect_sorted_rows(validate_conversations(formatted_df)) == [
        (1, None, True)
    ]
    expected_digest = hashlib.sha256(b"user\nx\nassistant\nx\n" * 10_000).hexdigest()
    assert collect_sorted_rows(
        audit_formatted_turns(formatted_df), "n_turns", "turns_sha256", "loss_chars"
    ) == [(20_000, expected_digest, 10_000)]


def test_long_conversation_splits_into_parts_with_same_validity(spark):
    rows = [(1, turn, ROLES["ua"[turn % 2]], str(turn)) for turn in range(8)]
    formatted_df = format_turns(make_turns_df(spark, rows))
    parts = collect_sorted_rows(
        assemble_conversations(formatted_df, turns_per_part=3), "part", "valid", "text"
    )
    assert [part[:2] for part in parts] == [(0, True), (1, True), (2, True)]
    assert (
        "".join(text for *_, text in parts)
        == assemble_conversations(formatted_df).first().text
    )


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_turns(make_turns_df(spark, []))
    assert (
        audit_formatted_turns(formatted_df).collect()
        == assemble_conversations(formatted_df).collect()
        == []
    )
