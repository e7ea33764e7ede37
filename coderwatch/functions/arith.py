"""Safe arithmetic for rates.

Division by zero gives NULL instead of an error (ANSI mode) or Inf/NaN, and the
rounding used for printed percentages is half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def half_even_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half to even to an integer, exactly, for integer num and den > 0.

    Floating-point division can land a true tie such as 60.575 on either side;
    quotient and remainder decide it exactly.
    """
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("bigint")
    return (
        F.when(r * 2 > den, q + 1)
        .when(r * 2 == den, q + F.pmod(q, F.lit(2)))
        .otherwise(q)
    )


def pct(num, den, digits: int | None = 2) -> Column:
    """100 * num / den for integer counts, rounded half to even exactly; NULL when den is 0."""
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    if digits is None:
        return F.try_divide((n * 100).cast("double"), d.cast("double"))
    scale = 10 ** digits
    rounded = half_even_quotient(n * (100 * scale), F.abs(d)) * F.signum(d).cast("bigint")
    return F.when(d != 0, rounded / F.lit(float(scale)))


def mean_2dp(col) -> Column:
    """Mean of values printed with two decimals, rounded half to even to two decimals, exactly.

    An aggregate: the values are summed as integer hundredths and the quotient
    rounded exactly. NULL when any value is NULL or there are none.
    """
    c = _c(col)
    hundredths = F.round(c * 100).cast("bigint")
    total = F.sum(hundredths)
    n = F.count(F.lit(1))
    ok = (F.count(c) == n) & (n > 0)
    return F.when(ok, half_even_quotient(total, n) / F.lit(100.0))


def round2(col) -> Column:
    """Round half to even to two places."""
    return F.bround(_c(col), 2)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(col) -> Column:
    return F.coalesce(_c(col), F.lit(0))
