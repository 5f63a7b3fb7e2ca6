"""Parse typed values and CSV fields from strings. Unparseable values become null instead of raising."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Spark's casts accept values that are invalid in a feed, such as "NaN", "1d" or a year as a timestamp.
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?\z"
_DECIMAL_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
_PATTERNS_BY_TYPE = {
    DoubleType(): _NUMBER_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}

# Matches a comma and the field after it. A field is quoted only if it starts with a quote.
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def parse(text: str, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, trimming surrounding spaces for non-string types."""
    if isinstance(data_type, StringType):
        return F.expr(text)
    if isinstance(data_type, TimestampNTZType):
        # A lambda anywhere in a projection makes Spark split the generated code into short methods.
        # Without one, parsing a whole trip becomes a single method too large for the JVM to compile.
        return F.expr(
            f"transform(array(trim({text})), bare -> {_safe_cast_sql('bare', data_type)})[0]"
        )
    return F.expr(_safe_cast_sql(f"trim({text})", data_type))


def _safe_cast_sql(text: str, data_type: DataType) -> str:
    sql_type = data_type.simpleString()
    if not isinstance(data_type, IntegralType):
        cast_sql = f"try_cast({text} AS {sql_type})"
        return (
            f"if({text} RLIKE r'{_PATTERNS_BY_TYPE[data_type]}', {cast_sql}, NULL)"
            if data_type in _PATTERNS_BY_TYPE
            else cast_sql
        )

    # Truncate any fractional part. IDs need all 64 bits, so the result is never cast through a double.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE
        WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
        WHEN {text} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
        WHEN {magnitude} < 1 THEN CAST(0 AS {sql_type})
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({text} AS DECIMAL(38, 19)) AS {sql_type})
    END"""


def split_fields(line: str) -> Column:
    """Split a CSV ``line`` into fields, stripping enclosing quotes and unescaping doubled quotes.

    A trailing carriage return is treated as part of the line ending. Fields with malformed quoting are left unchanged.
    """
    line = rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = f"""if(field LIKE '"%"', {unescaped}, field)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {line}, r'{_CSV_FIELD_PATTERN}'), field -> {unquoted})"
    return F.expr(
        f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""
    )


def normalize_header(fields: str) -> Column:
    """Lowercase the header ``fields``.

    ASCII names bypass ``lower``, whose first call takes seconds per executor to load Unicode tables.
    """
    ascii_lower = f"translate(name, '{ascii_uppercase}', '{ascii_lowercase}')"
    return F.expr(
        f"transform({fields}, name -> if(octet_length(name) = length(name), {ascii_lower}, lower(name)))"
    )


def has_content(line: str) -> Column:
    """Return whether ``line`` is non-blank. Lines with only spaces and control characters count as blank."""
    return F.expr(rf"{line} RLIKE r'[^\x00-\x20]'")
