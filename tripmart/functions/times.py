"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# All timestamps are after this origin, so truncating fractional seconds always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, which is how load and run times are stored."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return ``value`` as a TIMESTAMP_NTZ literal; ``F.lit`` would interpret it in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def utc_instant(timestamp: str) -> Column:
    """Convert ``timestamp`` to TIMESTAMP_LTZ, interpreting it as UTC."""
    return F.expr(f"to_timestamp_ltz(CAST({timestamp} AS STRING) || 'Z')")


def to_microseconds(timestamp: str) -> Column:
    """Convert ``timestamp`` to microseconds since midnight on 0000-01-01."""
    return F.expr(
        f"CAST(CAST({timestamp} - {_ORIGIN} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, each truncated to seconds, to two decimal places.

    In hundredths of a minute, whole seconds are multiples of 1/3 and never produce a rounding tie,
    so ``rint`` rounds correctly and avoids the decimal arithmetic of ``round``.
    """
    seconds = f"CAST({end} - {_ORIGIN} AS BIGINT) - CAST({start} - {_ORIGIN} AS BIGINT)"
    return F.expr(f"rint(({seconds}) * 100 / 60) / 100")


def date_key(date_expr: str) -> Column:
    """Return ``date_expr`` as an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"
    )


def day_name(date_expr: str) -> Column:
    """Return the full English weekday name of ``date_expr``."""
    return F.expr(f"get(array{DAY_NAMES}, weekday({date_expr}))")


def period_start(time_expr: str, grain: str) -> Column:
    """Truncate a date or timestamp to the start date of its ``day``, ``week`` (Monday) or ``month``."""
    if grain not in ("day", "week", "month"):
        raise ValueError(f"grain must be day, week or month, not {grain!r}")
    date_expr = f"CAST({time_expr} AS DATE)"
    return F.expr(date_expr if grain == "day" else f"trunc({date_expr}, '{grain}')")
