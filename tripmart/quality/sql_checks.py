"""User-defined checks written as SQL queries that return a single number."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from numbers import Number

from pyspark.sql import DataFrame, SparkSession

from tripmart.parallel import parallel_map
from tripmart.quality.results import SPARK_ERRORS, CheckResult, is_check_error
from tripmart.sources.views import as_views

log = logging.getLogger(__name__)

# Example checks over the raw_trips, trips and taxi_zones views. The first two demonstrate how an
# analysis error and a runtime error are reported.
EXAMPLE_CHECKS = {
    "no_missing_driver": "SELECT count_if(driver_id IS NULL) FROM trips",
    "aborting_check": "SELECT CAST(raise_error('gave up after ' || count(*) || ' trips') AS BIGINT) FROM trips",
    "no_dropoff_before_pickup": "SELECT count_if(dropoff_datetime < pickup_datetime) FROM trips",
    "no_trip_over_a_day": "SELECT count_if(trip_duration_min > 1440) FROM trips",
    "no_unlisted_pickup_zone": """
        SELECT count(pickup_location_id)
        FROM trips LEFT ANTI JOIN taxi_zones ON pickup_location_id = location_id""",
    "no_repeated_trip_key": """
        SELECT count(*) FROM (
            SELECT 1 FROM trips
            GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
            HAVING count(*) > 1)""",
    "bronze_matches_silver": "SELECT abs((SELECT count(*) FROM raw_trips) - (SELECT count(*) FROM trips))",
}


def run_sql_checks(
    spark: SparkSession, checks: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> list[CheckResult]:
    """Run ``checks``, a mapping of check name to SQL query, in parallel against ``tables``.

    The tables are registered as temporary views during the run; existing views with the same names
    are restored afterwards. A check that cannot run, or does not return exactly one finite number,
    is reported as an error without affecting the others. Fractional results are rounded away from
    zero so that they fail.
    """
    with as_views(spark, tables):
        return parallel_map(
            spark, lambda name: _run_check(spark, name, checks[name]), checks
        )


def _run_check(spark: SparkSession, name: str, query: str) -> CheckResult:
    try:
        values = [value for row in spark.sql(query).take(2) for value in row]
    except SPARK_ERRORS as error:
        if not is_check_error(error):
            raise
        log.warning("could not run %s: %s", name, str(error).partition("\n")[0])
        return CheckResult.errored(name)
    if (
        len(values) != 1
        or not isinstance(values[0], Number)
        or not math.isfinite(values[0])
    ):
        log.warning("%s must yield one number, but yielded %s", name, values)
        return CheckResult.errored(name)
    return CheckResult.measured(
        name, math.ceil(values[0]) if values[0] > 0 else math.floor(values[0])
    )
