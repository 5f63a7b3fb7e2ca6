"""Read CSV files with schema drift, where headers differ from file to file.

Spark's reader applies one header to all files in a scan. This module splits lines by position in a
single scan, regardless of the number of layouts, and uses a lookup table with one row per file to map
columns to positions. Values remain strings to avoid type conflicts between files.

Files and archived line tables use the same parsing rules: lines end with a line feed, the first line is
the header, and every line is tokenized by ``split_fields``.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.parsing import has_content, normalize_header, split_fields
from tripmart.functions.quoting import identifier, quote_string
from tripmart.operators.columns import prefix_reserved_names
from tripmart.operators.dedupe import keep_first
from tripmart.operators.joins import join_lookup
from tripmart.schemas import LINEAGE_SCHEMA
from tripmart.sources.scratch import stage

# Columns that identify a file in a line table.
FILE_KEY = ("batch_id", "source_file")
CRLF = "\r\n"
MAX_COLUMNS = 2000

_RESERVED_NAMES = (*LINEAGE_SCHEMA.names, "source_path")


def read_csv_with_schema_drift(
    spark: SparkSession, folder: str, expected_columns: Collection[str] = ()
) -> DataFrame:
    """Read the files under ``folder`` into one row of strings per non-blank data line.

    The columns are the union of all lowercased header names, followed by ``source_path`` and
    ``source_file``. Duplicate names use their first occurrence, and names reserved for lineage get the
    prefix ``delivered_``. Empty and missing fields are null; extra fields are ignored. A header
    with none of the ``expected_columns`` is treated as invalid and adds no columns.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS source_path",
        "_metadata.file_block_start AS split_start",
    )
    headers = stage(_extract_file_headers(lines))
    names = _column_names(headers, expected_columns)
    lines_with_layout = _with_column_positions(
        lines,
        headers.withColumn("source_file", _file_name("source_path")),
        ["source_path"],
        names,
    )

    # There are no line numbers, but identical lines are interchangeable, so drop one header match per file.
    matches_header = F.col("line_text") == F.col("header_text")
    occurrence = F.expr(
        "row_number() OVER (PARTITION BY source_path ORDER BY split_start)"
    )
    repeated_headers = (
        lines_with_layout.filter(matches_header)
        .withColumn("copy", occurrence)
        .filter("copy > 1")
        .drop("copy")
    )
    return _extract_fields(
        lines_with_layout.filter(~matches_header).union(repeated_headers),
        names,
        "source_path",
        "source_file",
    )


def parse_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the columns in ``names`` from a line table, using the same rules as ``read_csv_with_schema_drift``."""
    lines_with_layout = _with_column_positions(
        lines, extract_headers(lines), FILE_KEY, names
    )
    return _extract_fields(
        lines_with_layout.filter("line_no > header_line_no"), names, *FILE_KEY
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first row of each file in a line table. Only candidate lines are shuffled."""
    max_first_line_no = (
        lines.groupBy(*FILE_KEY)
        .agg(F.min("line_no").alias("start"))
        .agg(F.max("start"))
        .scalar()
    )
    return keep_first(
        lines.filter(F.col("line_no") <= max_first_line_no),
        FILE_KEY,
        prefer=["line_no"],
    )


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return ``header_line_no`` and the ``header`` array of column names for each file in a line table."""
    return _with_header(get_first_lines(lines)).select(
        *FILE_KEY, F.col("line_no").alias("header_line_no"), "header"
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read CSV into typed rows and add ``source_path``. The header must match ``schema``.

    Quoted values may contain line breaks. Multiline mode (one task per file) is enabled only if some do, since a
    split could then begin inside a value. Spark would rewrite those line breaks without an explicit ``lineSep``.
    """
    lines = spark.read.text(path, lineSep="\n")
    options = {}
    if not lines.filter(
        r"""regexp_count(value, '"') % 2 = 1 OR value RLIKE r'(?s)\r.'"""
    ).isEmpty():
        options = {
            "multiLine": True,
            "lineSep": CRLF if lines.first().value.endswith("\r") else "\n",
        }
    df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, escape='"', **options
    )
    return df.withColumn("source_path", F.col("_metadata.file_path"))


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_text`` and ``header``. Only the first split can contain it."""
    first_lines = (
        lines.filter("split_start = 0")
        .withColumn("position", F.monotonically_increasing_id())
        .groupBy("source_path")
        .agg(F.expr("min_by(line_text, position) AS line_text"))
    )
    return _with_header(first_lines).withColumnRenamed("line_text", "header_text")


def _with_header(first_lines: DataFrame) -> DataFrame:
    """Parse each line into a ``header`` array of lowercase names, stripping any byte-order mark."""
    fields = split_fields(r"regexp_replace(line_text, r'\A\uFEFF+', '')")
    return first_lines.withColumn("header", fields).withColumn(
        "header", normalize_header("header")
    )


def _column_names(headers: DataFrame, expected_columns: Collection[str]) -> list[str]:
    valid_headers = (
        headers.filter(F.arrays_overlap("header", F.lit(list(expected_columns))))
        if expected_columns
        else headers
    )
    names = (
        valid_headers.select(F.explode("header"))
        .filter("col != ''")
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(names) > MAX_COLUMNS:
        raise ValueError(
            f"the files name more than {MAX_COLUMNS} columns; some must lack their header"
        )
    return sorted(name for (name,) in names)


def _file_name(uri: str) -> Column:
    """Return a file's base name, or NAME for chunks under a ``source_file=NAME`` partition folder."""

    def url_decode(expr: str) -> str:
        return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"

    path = url_decode(uri)
    partition_value = f"nullif(regexp_extract({path}, '.*/source_file=([^/]+)/'), '')"
    return F.expr(
        f"substring_index(coalesce({url_decode(partition_value)}, {path}), '/', -1)"
    )


def _with_column_positions(
    lines: DataFrame, headers: DataFrame, file_key: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Join each line to its file's ``layout``: the index of each column in the header, or -1 if missing."""
    positions = ", ".join(
        f"array_position(header, {quote_string(name)}) - 1" for name in names
    )
    layouts = headers.withColumn(
        "layout", F.expr(f"CAST(array({positions}) AS ARRAY<INT>)")
    ).drop("header")
    return join_lookup(lines, layouts, file_key, how="inner")


def _extract_fields(
    lines: DataFrame, names: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Extract the columns in ``names`` from non-blank data ``lines``, which must have a ``layout`` column."""
    columns = map(identifier, prefix_reserved_names(names, _RESERVED_NAMES))
    field_exprs = (
        f"nullif(get(fields, layout[{index}]), '') AS {name}"
        for index, name in enumerate(columns)
    )
    parsed_lines = lines.filter(has_content("line_text")).withColumn(
        "fields", split_fields("line_text")
    )
    return parsed_lines.selectExpr(*field_exprs, *passthrough_columns)
