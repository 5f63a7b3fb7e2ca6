"""Format conversations for fine-tuning: validate role order, apply a chat template, and build the loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.tasks import map_groups, materialize
from tripmart.operators.joins import join_one_to_one

_TURNS_PER_BLOCK = 4096
_DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string,
    loss_chars bigint, loss_sha256 string, formatted_chars bigint"""


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine whose state is the previous turn's role, or None at the start."""

    transitions: Mapping[str | None, Collection[str]]
    accepting: Collection[str]

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        allowed = F.lit(False)
        for source, targets in self.transitions.items():
            allowed |= state.eqNullSafe(source) & role.isin(*targets)
        return allowed


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    Texts and roles are escaped by doubling backslashes and inserting a backslash after the first character
    of each marker. This prevents text from injecting a turn, and ``unescape`` reverses it losslessly.
    """

    turn_start: str
    turn_end: str
    roles: RoleStateMachine
    learned_roles: Collection[str] = ("assistant",)
    learns_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = (self.turn_start, self.turn_end)
        if any(
            len(marker) < 2 or "\\" in marker or "\n" in marker for marker in markers
        ):
            raise ValueError(
                "a marker needs two or more characters, and no backslash or newline"
            )
        if any(
            other.startswith(marker[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(marker))
        ):
            raise ValueError("no marker may begin with the end of a marker")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and turn markers in ``text``."""
        escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (self.turn_start, self.turn_end)
        )
        return F.regexp_replace(escaped, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted_text: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
        turn_pattern = (
            rf"(?s)\A((?:[^\\\n]++|\\.)*+)\n(.*){re.escape(self.turn_end)}\n\z"
        )
        turns = F.filter(
            F.split(formatted_text, re.escape(self.turn_start)),
            lambda _, index: index > 0,
        )
        return F.transform(
            turns,
            lambda turn: F.struct(
                self.unescape(F.regexp_extract(turn, turn_pattern, 1)).alias("role"),
                self.unescape(F.regexp_extract(turn, turn_pattern, 2)).alias("text"),
            ),
        )


CHAT_MARKUP = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    roles=RoleStateMachine(
        transitions={
            None: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        },
        accepting=("assistant",),
    ),
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHAT_MARKUP) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as formatted text segments.

    Returns one row per turn with ``conv_id``, ``position`` (zero-based), ``role``, ``in_order`` (whether the
    role transition is valid) and ``segments``: header, body and footer, each with ``text`` and a ``loss`` flag.

    Null texts and roles become empty strings, null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` form one conversation.
    Out-of-order turns are still formatted. Other columns are ignored, and empty input gives empty output.
    """
    role = F.col("role")
    in_loss_mask = F.col("role").isin(*template.learned_roles)
    escaped_role = F.replace(template.escape(role), F.lit("\n"), F.lit("\\\n"))
    segments = (
        (F.concat(F.lit(template.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
        (template.escape(F.col("text")), in_loss_mask),
        (
            F.lit(f"{template.turn_end}\n"),
            in_loss_mask & F.lit(template.learns_turn_end),
        ),
    )
    return _with_position_and_state(turns).select(
        "conv_id",
        "position",
        "role",
        template.roles.allows(F.col("state"), role).alias("in_order"),
        F.array(
            *(
                F.struct(text.alias("text"), loss.alias("loss"))
                for text, loss in segments
            )
        ).alias("segments"),
    )


def validate_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Validate the role order of each conversation in the output of ``format_turns``.

    Returns one row per ``conv_id`` with ``first_out_of_order`` (a position or null) and ``valid``.
    A conversation is valid if every transition is allowed and it ends in an accepting state. No text is
    aggregated, so this scales to conversations of any length.
    """
    ends_in_accepting_state = F.max_by("role", "position").isin(
        *template.roles.accepting
    )
    return formatted_turns.groupBy("conv_id").agg(
        F.min(F.when(~F.col("in_order"), F.col("position"))).alias(
            "first_out_of_order"
        ),
        (F.every("in_order") & ends_in_accepting_state).alias("valid"),
    )


def assemble_conversations(
    formatted_turns: DataFrame,
    template: ChatTemplate = CHAT_MARKUP,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build training examples with ``conv_id``, ``part``, ``segments``, concatenated ``text`` and validation results.

    Conversations longer than ``turns_per_part`` turns are split into parts, numbered from 0, to bound row
    size without dropping turns. The validation results apply to the whole conversation.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    parts = formatted_turns.groupBy(
        "conv_id", F.expr(f"position DIV {turns_per_part} AS part")
    )
    examples = parts.agg(F.flatten(sorted_turns["segments"]).alias("segments"))
    validation_results = validate_conversations(
        formatted_turns, template
    ).withColumnRenamed("conv_id", "judged")
    joined = examples.join(
        materialize(validation_results), F.expr("conv_id <=> judged")
    ).drop("judged")
    return joined.withColumn("text", F.array_join("segments.text", ""))


def audit_formatted_turns(
    formatted_turns: DataFrame, template: ChatTemplate = CHAT_MARKUP
) -> DataFrame:
    """Parse the output of ``format_turns`` and return each conversation's digests and validation results.

    ``turns_sha256`` hashes role, newline, text, newline for every turn, and ``loss_sha256`` hashes the unescaped
    text included in the loss. Turns are hashed incrementally, so conversations can be of any length.
    """
    text = F.array_join("segments.text", "")
    lines = F.transform(
        template.parse(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    loss_text = template.unescape(
        F.array_join(F.filter("segments", lambda segment: segment["loss"])["text"], "")
    )
    parsed = formatted_turns.select(
        "conv_id",
        "position",
        lines.alias("lines"),
        loss_text.alias("learned"),
        F.length(text).alias("chars"),
    )
    digests = map_groups(
        parsed, ["conv_id"], _digest_conversation, _DIGEST_SCHEMA, order=["position"]
    )
    return join_one_to_one(
        digests, validate_conversations(formatted_turns, template), ["conv_id"]
    )


def _digest_conversation(turns: Iterator[dict]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for turn in turns:
        turns_hash.update("".join(turn["lines"]).encode())
        loss_hash.update(turn["learned"].encode())
        n_turns += len(turn["lines"])
        loss_chars += len(turn["learned"])
        formatted_chars += turn["chars"]
    yield turn[
        "conv_id"
    ], n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _with_position_and_state(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``state`` (the previous turn's role).

    To avoid skew from very long conversations, turns are partitioned into blocks by turn number and sorted
    within each block. A block's offset and initial state come from aggregates of the preceding blocks.
    """
    turns_with_block = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"struct(conv_id, turn IS NULL AS unnumbered, turn DIV {_TURNS_PER_BLOCK} AS number) AS block",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy("block")
    block_starts = (
        turns_with_block.groupBy("block")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "block",
            (F.sum("size").over(conversation_window) - F.col("size")).alias(
                "turns_before"
            ),
            F.lag("last_role").over(conversation_window).alias("entry_state"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return turns_with_block.join(block_starts, "block").withColumns(
        {
            "position": F.col("turns_before") + F.row_number().over(block_window) - 1,
            "state": F.coalesce(F.lag("role").over(block_window), "entry_state"),
        }
    )
