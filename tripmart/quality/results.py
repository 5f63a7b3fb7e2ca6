"""Data quality check results. Each check returns one number and passes only if it is zero."""

from __future__ import annotations

import re
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.bands import first_matching_label
from tripmart.schemas import BIGINT, TEXT, build_schema

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"
CHECK_RESULT_SCHEMA = build_schema(test_name=TEXT, result_value=BIGINT, status=TEXT)

# Exceptions raised in Python when a query fails during planning or execution.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# SQLSTATE classes for errors caused by the query or its data: unsupported feature, cardinality
# violation, invalid value, syntax error or unresolved name, and user-raised error.
_CHECK_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")


def is_check_error(error: PySparkException | Py4JJavaError) -> bool:
    """Return whether the check caused the error, rather than infrastructure (e.g. lost executor, unreadable file)."""
    match = re.search(r"SQLSTATE: (\w+)", str(error))
    return isinstance(error, AnalysisException) or bool(
        match and match[1].startswith(_CHECK_ERROR_SQLSTATE_CLASSES)
    )


class CheckResult(NamedTuple):
    """The result of a single check."""

    test_name: str
    result_value: int
    status: str

    @classmethod
    def measured(cls, name: str, value: int) -> CheckResult:
        """Create a PASS result if ``value`` is zero, or a FAIL result otherwise."""
        return cls(name, value, PASS if value == 0 else FAIL)

    @classmethod
    def errored(cls, name: str) -> CheckResult:
        """Create an ERROR result for a check that could not run."""
        return cls(name, -1, ERROR)


def get_check_status(value_col: str) -> Column:
    """Return a status column that is PASS where ``value_col`` is zero and FAIL otherwise."""
    return first_matching_label({PASS: f"{value_col} = 0"}, FAIL)


def summarize_results(results: DataFrame) -> DataFrame:
    """Count the checks run, passed and failed per batch, and list the failed check names."""
    is_failed = F.col("status") == FAIL
    return results.groupBy("batch_id").agg(
        F.count("*").cast("int").alias("checks_run"),
        F.count_if(F.col("status") == PASS).cast("int").alias("checks_passed"),
        F.count_if(is_failed).cast("int").alias("checks_failed"),
        F.array_join(
            F.sort_array(F.collect_set(F.when(is_failed, F.col("test_name")))), ","
        ).alias("failed_checks"),
    )
