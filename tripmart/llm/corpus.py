"""Read documents, derive a compact document key, and join findings back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bloom import bloom_filter_join

# DDL schema fragment for the document key column.
DOC_KEY_SCHEMA = "doc struct<id: bigint, text_hash: bigint>"

_DOC_KEY_EXPR = "struct(bigint(doc_id) AS id, xxhash64(text) AS text_hash) AS doc"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_doc_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``doc`` key, ``text`` as UTF-8 bytes (empty if null), and any ``extra_columns``."""
    return docs.select(
        F.expr(_DOC_KEY_EXPR), text_bytes().alias("text"), *extra_columns
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings`` on the ``doc`` key, nesting the original columns in a ``row`` struct.

    The struct prevents column name collisions. Texts without findings are not shuffled.
    """
    return bloom_filter_join(
        docs.selectExpr("struct(*) AS row", _DOC_KEY_EXPR), findings, "doc"
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` intervals into a sorted ``spans`` array per ``doc``.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    spans_by_doc = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), *aggregates
    )
    merge_expr = """zip_with(
        filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]),
        filter(ends, (at, i) -> i = size(ends) - 1 OR starts[i + 1] > at),
        (first, last) -> struct(first AS start, last AS end))"""
    sorted_bounds = spans_by_doc.withColumns(
        {"starts": F.sort_array("spans.start"), "ends": F.sort_array("spans.end")}
    )
    return sorted_bounds.withColumn("spans", F.expr(merge_expr)).drop("starts", "ends")


def covered_length(spans_column: str) -> Column:
    """Return the total length of an array of disjoint spans, or 0 if the array is null."""
    return F.expr(
        f"coalesce(aggregate({spans_column}, 0L, (total, span) -> total + span.end - span.start), 0L)"
    )
