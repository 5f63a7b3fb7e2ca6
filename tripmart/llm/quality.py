"""Evaluate document quality in pure Spark SQL, using two fixed rules and a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.decision_list import Rule, first_matching_rule, learn_rules
from tripmart.llm.labels import sample_labelled_docs

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to rules, as SQL expressions over the output of ``with_text_counts``. Word length is
# deliberately excluded: it varies more between languages than between high- and low-quality text.
STATISTICS = {
    "n_words": "n_words",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_exclamations": "[!?]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}


def with_text_counts(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return word, line and character counts for each full text, with ``passthrough_col`` aliased as ``row``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts the words in trigrams that occur more than once.
    """
    text = F.col("text")
    tokenized = docs.select(
        passthrough_col.alias("row"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    # Sorting makes identical trigrams adjacent, so the cost is O(n log n) even for very large texts. The
    # two trailing partial trigrams are padded with nulls and never match.
    words, n_words = F.col("words"), F.size("words")
    trigrams = F.arrays_zip(
        words.alias("a"),
        F.slice(words, 2, n_words).alias("b"),
        F.slice(words, 3, n_words).alias("c"),
        F.sequence(F.lit(1), F.greatest(n_words, F.lit(1))).alias("at"),
    )

    def equals_neighbour(trigram: Column, index: Column) -> Column:
        neighbour = F.get("windows", index)
        return (
            (trigram["c"] == neighbour["c"])
            & (trigram["b"] == neighbour["b"])
            & (trigram["a"] == neighbour["a"])
        )

    repeated_trigrams = F.filter(
        "windows", lambda x, i: equals_neighbour(x, i - 1) | equals_neighbour(x, i + 1)
    )
    repeated_positions = F.flatten(
        F.transform(repeated_trigrams["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    counts = {
        "n_words": n_words,
        "word_chars": F.length(F.concat_ws("", words)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
        **{
            name: F.regexp_count(text, F.lit(pattern))
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    # Use a generator to block predicate pushdown, which would recompute the counts for each filter.
    count_cols = F.inline(
        F.array(
            F.struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )
        )
    )
    return tokenized.withColumn("windows", F.sort_array(trigrams)).select(
        "row", count_cols
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those whose ``quality`` in ``labels`` is 0.

    Trains on the ``STATISTICS`` of at most ``max_examples`` documents, selected by ``sample_labelled_docs``.
    Returns no rules unless the sample contains both high- and low-quality examples.
    """
    sample = sample_labelled_docs(docs, labels, ["quality"], max_examples)
    features = with_text_counts(sample, F.struct("draw", "quality")).select(
        "row.*", _statistics_struct().alias("statistics")
    )
    rows = sorted(features.collect())
    examples = np.array(
        [tuple(row.statistics) for row in rows], [(name, float) for name in STATISTICS]
    )
    return learn_rules(examples, np.array([row.quality == 0 for row in rows], bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, five counts, ``base_failed``, ``kept`` and first matching learned ``rule``.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty text)
    or more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated trigrams. It is kept if it passes
    both and matches no learned rule. Rows are evaluated independently of their ids, without a shuffle.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = _apply_quality_rules(docs, F.col("doc_id"), rules)
    return evaluated.select(
        F.col("row").alias("doc_id"), *count_cols, "base_failed", "kept", "rule"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    return (
        _apply_quality_rules(docs, F.struct("*"), rules).filter("kept").select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    result_cols = {
        "base_failed": base_failed,
        "rule": first_matching_rule(rules, _statistics_struct()),
    }
    evaluated = with_text_counts(docs, passthrough_col).withColumns(result_cols)
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def _statistics_struct() -> Column:
    return F.struct(
        *(
            F.expr(formula).cast("double").alias(name)
            for name, formula in STATISTICS.items()
        )
    )
