"""Row-level validation rules that determine whether a trip is published or quarantined.

A comparison with null is not a violation, so every trip is either valid or quarantined, never both.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.times import utc_instant
from tripmart.schemas import MAX_TRIP_DATE

DQ_QUARANTINE_REASON = "failed_dq_checks"


@dataclass(frozen=True)
class RowRules:
    """The five validation rules, configured by the maximum distance in miles and the latest allowed trip date."""

    max_distance: float = 200
    horizon: date = MAX_TRIP_DATE

    def violations(self) -> dict[str, str]:
        """Map each rule name to the SQL predicate that matches trips violating it."""
        return {
            "zero_fare": "fare_amount = 0 AND total_amount > 0",
            "impossible_distance": f"trip_distance > double('{self.max_distance}')",
            "zero_passengers": "passenger_count = 0",
            "future_date": f"trip_date > DATE '{self.horizon}'",
            "negative_fare": "fare_amount < 0",
        }

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true if a trip violates any rule."""
        return F.expr(f"({' OR '.join(self.violations().values())}) IS TRUE")

    def failed_rules(self) -> Column:
        """Return the comma-separated names of the rules a trip violates, or an empty string if none."""
        rule_exprs = ", ".join(
            f"if({predicate}, '{name}', NULL)"
            for name, predicate in self.violations().items()
        )
        return F.expr(f"concat_ws(',', {rule_exprs})")

    def passing(self, trips: DataFrame) -> DataFrame:
        """Return the trips that pass every rule and can be published."""
        return trips.filter(~self.is_broken())

    def quarantined(self, trips: DataFrame, run_time: datetime) -> DataFrame:
        """Return the invalid trips with their failed rules, quarantine reason and the run time in UTC."""
        return trips.filter(self.is_broken()).withColumns(
            {
                "failed_rules": self.failed_rules(),
                "quarantine_reason": F.lit(DQ_QUARANTINE_REASON),
                "quarantine_timestamp": utc_instant(f"'{run_time}'"),
            }
        )


STANDARD_RULES = RowRules()

# Speed is only meaningful for trips with a positive distance and a positive duration of at most three hours.
PLAUSIBLE_TRIP_CONDITION = (
    "trip_distance > 0 AND trip_duration_min > 0 AND trip_duration_min <= 180"
)
