"""Bucket pickup hours into time blocks and fares into categories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.quoting import quote_string

# Inclusive pickup hour range of each block. All other hours, and nulls, default to late night.
TIME_BLOCK_HOURS = {
    "EARLY_MORNING": (5, 8),
    "MORNING": (9, 11),
    "AFTERNOON": (12, 14),
    "EVENING": (15, 17),
    "NIGHT": (18, 20),
}
DEFAULT_TIME_BLOCK = "LATE_NIGHT"
TIME_BLOCKS = (*TIME_BLOCK_HOURS, DEFAULT_TIME_BLOCK)

# Inclusive upper bound of each category. All other fares, and nulls, default to premium.
FARE_UPPER_BOUNDS = {"ZERO_OR_NEGATIVE": 0, "LOW": 10, "MEDIUM": 30, "HIGH": 60}
DEFAULT_FARE_CATEGORY = "PREMIUM"


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none matches."""
    cases = " ".join(
        f"WHEN {condition} THEN {quote_string(label)}"
        for label, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} ELSE {quote_string(default)} END")


def time_block(hour: str) -> Column:
    """Return the time block for ``hour``."""
    conditions = {
        block: f"{hour} >= {start} AND {hour} <= {end}"
        for block, (start, end) in TIME_BLOCK_HOURS.items()
    }
    return first_matching_label(conditions, DEFAULT_TIME_BLOCK)


def fare_category(fare: str) -> Column:
    """Return the price category for ``fare``."""
    conditions = {
        category: f"{fare} <= {upper_bound}"
        for category, upper_bound in FARE_UPPER_BOUNDS.items()
    }
    return first_matching_label(conditions, DEFAULT_FARE_CATEGORY)


def relabel(label: str, replacements: Mapping[str, str]) -> Column:
    """Map ``label`` using ``replacements``, leaving unmapped values unchanged."""
    cases = " ".join(
        f"WHEN {quote_string(old)} THEN {quote_string(new)}"
        for old, new in replacements.items()
    )
    return F.expr(f"CASE {label} {cases} ELSE {label} END")
