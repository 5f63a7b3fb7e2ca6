"""Test column expressions on boundary values and edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.support import table
from tripmart.functions import bands, money, parsing, times
from tripmart.functions.hashing import row_hash
from tripmart.functions.quoting import identifier, quote_string
from tripmart.schemas import BIGINT, DOUBLE, INT, TIMESTAMP_NTZ


def evaluate(spark, dtype, values, expression):
    """Evaluate ``expression`` over a column ``x`` containing ``values`` and return the results as a list."""
    return [
        row[0]
        for row in table(spark, f"x {dtype}", zip(values)).select(expression).collect()
    ]


def test_time_blocks_include_both_bounds(spark):
    expected = {
        **dict.fromkeys([0, 4, 21, 23, None], "LATE_NIGHT"),
        **dict.fromkeys([5, 8], "EARLY_MORNING"),
        **dict.fromkeys([9, 11], "MORNING"),
        **dict.fromkeys([12, 14], "AFTERNOON"),
        **dict.fromkeys([15, 17], "EVENING"),
        **dict.fromkeys([18, 20], "NIGHT"),
    }
    assert evaluate(spark, "int", expected, bands.time_block("x")) == list(
        expected.values()
    )


def test_fare_categories_include_upper_bound(spark):
    expected = {
        **dict.fromkeys([-1.0, 0.0], "ZERO_OR_NEGATIVE"),
        **dict.fromkeys([0.01, 10.0], "LOW"),
        **dict.fromkeys([10.01, 30.0], "MEDIUM"),
        **dict.fromkeys([30.01, 60.0], "HIGH"),
        **dict.fromkeys([60.01, math.nan, None], "PREMIUM"),
    }
    assert evaluate(spark, "double", expected, bands.fare_category("x")) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2019-01-01 10:00:00.900", "2019-01-01 10:00:01.100", 0.02),
        ("2019-01-01 23:59:00", "2019-01-02 00:01:20", 2.33),
        ("2019-01-01 10:00:40", "2019-01-01 10:00:00", -0.67),
        ("2019-03-10 01:59:00", "2019-03-10 03:00:00", 61.0),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.400", 0.02),
    ],
)
def test_duration_is_wall_clock_time_in_whole_seconds(spark, start, end, minutes):
    df = table(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [map(datetime.fromisoformat, (start, end))],
    )
    assert df.select(times.minutes_between("a", "b")).first()[0] == minutes


def test_calendar_functions(spark):
    dates = [date(2019, 12, 31)]
    assert evaluate(spark, "date", [*dates, None], times.date_key("x")) == [
        20191231,
        None,
    ]
    assert evaluate(spark, "date", [*dates, None], times.day_name("x")) == [
        "Tuesday",
        None,
    ]
    assert evaluate(spark, "date", dates, times.period_start("x", "week")) == [
        date(2019, 12, 30)
    ]
    with pytest.raises(ValueError, match="grain"):
        times.period_start("x", "fortnight")


def test_utc_instant_ignores_session_time_zone(spark):
    (instant,) = evaluate(
        spark, "timestamp_ntz", [datetime(2019, 3, 10, 2, 30)], times.utc_instant("x")
    )
    assert instant.astimezone(timezone.utc) == datetime(
        2019, 3, 10, 2, 30, tzinfo=timezone.utc
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            INT,
            {
                "1.0": 1,
                " 2 ": 2,
                "-1.9": -1,
                "+.5": 0,
                "1.25e2": 125,
                "2147483648": None,
                "x": None,
                "\t1": None,
            },
        ),
        (
            BIGINT,
            {
                "9007199254740993.9": 2**53 + 1,
                "9223372036854775808": None,
                "1e-999999999": 0,
                "1e19": None,
            },
        ),
        (
            DOUBLE,
            {
                "0": 0.0,
                " 5. ": 5.0,
                "-1E2": -100.0,
                "NaN": None,
                "Infinity": None,
                "1d": None,
                "1,5": None,
            },
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2019-03-10T02:30:00.5": datetime(2019, 3, 10, 2, 30, 0, 500_000),
                "2019-02-29 00:00:00": None,
                "2019-01-01": None,
                "2019-01-01 10:00:00Z": None,
            },
        ),
    ],
)
def test_parse_returns_null_for_invalid_input(spark, kind, expected):
    assert evaluate(spark, "string", expected, parsing.parse("x", kind)) == list(
        expected.values()
    )


def test_only_commas_outside_quotes_separate_fields(spark):
    expected = {
        ",a,": ["", "a", ""],
        '"a,""b""",c': ['a,"b"', "c"],
        '5" tall,6" wide': ['5" tall', '6" wide'],
    }
    assert evaluate(spark, "string", expected, parsing.split_fields("x")) == list(
        expected.values()
    )


def test_sum_of_cents_is_exact(spark):
    rng = random.Random(1)
    cents = [rng.randint(-(10**9), 10**9) for _ in range(5000)]
    amounts = [value / 100 for value in cents]
    assert evaluate(spark, "double", amounts, money.money_sum("x")) == [
        float(Decimal(sum(cents)) / 100)
    ]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1.005], 1.01, 1.01),
        ([-2.675, None], -2.68, -2.68),
        ([0.01, 0.02], 0.03, 0.02),
        ([1.0, math.inf], math.inf, math.inf),
        ([None], None, None),
        ([], None, None),
    ],
)
def test_sum_and_mean_round_half_away_from_zero(spark, amounts, total, mean):
    assert evaluate(spark, "double", amounts, money.rounded_sum("x")) == [total]
    assert evaluate(spark, "double", amounts, money.rounded_mean("x")) == [mean]


def test_net_sum_supports_retracting_nan_and_infinity(spark):
    entries = [(math.nan, 1), (math.nan, -1), (math.inf, 1), (math.inf, -1), (2.5, 1)]
    net_sum = money.rounded_net_sum("amount", "sign")
    assert (
        table(spark, "amount double, sign int", entries).select(net_sum).first()[0]
        == 2.5
    )
    assert math.isnan(
        table(spark, "amount double, sign int", [*entries, (math.nan, 1)])
        .select(net_sum)
        .first()[0]
    )


def test_row_hash_distinguishes_null_positions(spark):
    assert (
        table(spark, "a int, b int", [(1, None), (None, 1)])
        .select(row_hash("ab"))
        .distinct()
        .count()
        == 2
    )


def test_quoting_escapes_special_characters(spark):
    text = "it's a \\ `name`"
    assert spark.range(1).selectExpr(
        f"{quote_string(text)} AS {identifier(text)}"
    ).first().asDict() == {text: text}
