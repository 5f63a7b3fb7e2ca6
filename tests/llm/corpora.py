"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

Document = tuple[int | None, str | None]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "spans",
    "kept",
    "rule",
    "n_words",
    "block",
    "keeper",
    "contaminated",
    "_hash",
    "a.b",
)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sé",
    "vo",
    "zan",
    "pri",
    "dö",
    "el",
    "ost",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is effectively unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return rows covering null, empty, blank, non-ASCII and very long text, null and duplicate IDs, and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\r\n"),
        (9004, "日本語 😀\u00a0İK\x00 end"),
        (9005, generate_text(9005, 60_000)),
        (9006, "x" * 20_000),
        (None, generate_text(9007, 120)),
        (None, None),
        (9008, generate_text(9008, 120)),
        (9008, generate_text(9009, 120)),
        (9010, generate_text(9010, 120)),
        (9010, generate_text(9010, 120)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with a null ``source`` and conflicting column names."""
    metadata_columns = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    conflicting_columns = [
        F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        table(spark, "doc_id bigint, text string", rows)
        .repartition(3)
        .withColumns(metadata_columns)
        .select("*", *conflicting_columns)
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a generated Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_rows_equal(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {actual_counts - expected_counts!s:.500}, missing: {expected_counts - actual_counts!s:.500}"
