"""Sums and means of monetary amounts that are stored as doubles but represent decimals.

Floating-point addition is order-dependent, and its error can round a tie in the wrong direction.
Casting every row to a decimal is slow and loses NaN. Instead, each amount is split into whole cents,
which doubles sum exactly up to 90 trillion currency units, and a remainder. The remainder is zero
for ordinary amounts, and holds fractional cents, very large values, infinities and NaN.

Unless noted otherwise, all aggregates ignore nulls and return null when there are no values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = "double('inf')"


def is_finite(amount: str) -> Column:
    """Return whether ``amount`` is neither NaN nor infinite, or null for null input."""
    return F.expr(f"abs({amount}) < {_INFINITY}")


def money_sum(amount: str) -> Column:
    """Return the unrounded sum, which is independent of row order for whole-cent amounts."""
    cents, remainder = _partial_sums_sql(amount)
    return F.expr(f"{cents} / 100 + {remainder}")


def rounded_sum(amount: str, places: int = 2, over: str | None = None) -> Column:
    """Return the sum of a group, or of the window defined by ``over``, rounded half away from zero."""
    return F.expr(f"round({_total_cents_sql(amount, over)}, {places - 2}) / 100")


def rounded_mean(amount: str) -> Column:
    """Return the mean to two decimal places, rounded half away from zero."""
    return F.expr(
        f"round(try_divide({_total_cents_sql(amount)}, count({amount}))) / 100"
    )


def rounded_net_sum(amount: str, sign: str) -> Column:
    """Return the net sum to two decimal places, where rows with ``sign`` -1 retract matching +1 rows.

    NaN and infinities cannot be subtracted, so they are counted and propagate only if their net count
    is positive. NaN counts as both infinities, which sum to NaN. Returns zero when there are no values.
    """
    finite_cents = _total_cents_sql(
        f"if(abs({amount}) < {_INFINITY}, {amount} * {sign}, NULL)"
    )
    non_finite_terms = (
        f"if(sum(if(isnan({amount}) OR {amount} = {infinity}, {sign}, 0)) > 0, {infinity}, 0)"
        for infinity in (_INFINITY, f"-{_INFINITY}")
    )
    return F.expr(
        " + ".join([f"coalesce(round({finite_cents}) / 100, 0)", *non_finite_terms])
    )


def _partial_sums_sql(amount: str, over: str | None = None) -> tuple[str, str]:
    cents = f"if(abs({amount}) < 1e13, rint(({amount}) * 100), 0)"
    window = "" if over is None else f" OVER ({over})"
    return f"sum({cents}){window}", f"sum({amount} - {cents} / 100){window}"


def _total_cents_sql(amount: str, over: str | None = None) -> str:
    cents, remainder = _partial_sums_sql(amount, over)
    # Round the remainder to 7 decimal places to remove floating-point error, so 1.005 is 100.5 cents.
    return f"({cents} + round({remainder} * 100, 7))"
