"""Exact money arithmetic and rounding.

Salaries are DECIMAL(10,2) in lakhs a year.  Averages and shares are formed
from integer sums (salaries in hundredths) and counts, and rounded with
integer division, so results never depend on floating-point summation order
or on how the rows were partitioned.  Two rounding rules are offered: half
away from zero (``"half_up"``) and half to even (``"half_even"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def hundredths(c) -> Column:
    """A DECIMAL(_,2) amount as a whole number of hundredths (BIGINT)."""
    return (_col(c) * F.lit(100)).cast("long")


def mid_hundredths2(min_col="salary_min", max_col="salary_max") -> Column:
    """Twice the salary midpoint, in hundredths; NULL unless both ends are set."""
    return hundredths(min_col) + hundredths(max_col)


def mid_decimal(min_col="salary_min", max_col="salary_max") -> Column:
    """Exact salary midpoint ``(min + max) / 2`` as DECIMAL(12,3)."""
    return ((_col(min_col) + _col(max_col)) * F.lit(0.5).cast("decimal(2,1)")).cast(
        "decimal(12,3)"
    )


def round_ratio(num, den, places: int = 0, mode: str = HALF_UP) -> Column:
    """``num / den`` rounded to ``places`` decimals with exact integer arithmetic.

    ``num`` and ``den`` are integral columns; the result is a DOUBLE holding the
    nearest binary value to the exactly rounded decimal, or NULL when ``den`` is
    NULL or not positive.
    """
    scale = 10**places
    n = _col(num).cast("long") * F.lit(scale)
    d = _col(den).cast("long")
    a = F.abs(n)
    if mode == HALF_UP:
        q = _div(a * 2 + d, d * 2)
    elif mode == HALF_EVEN:
        q0 = _div(a, d)
        twice_r = (a - q0 * d) * 2
        bump = (
            F.when(twice_r > d, 1)
            .when((twice_r == d) & (F.pmod(q0, F.lit(2)) == 1), 1)
            .otherwise(0)
        )
        q = q0 + bump
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale)))


def mean_mid(sum_h2, count, places: int, mode: str = HALF_UP) -> Column:
    """Mean salary midpoint from ``sum(min_h + max_h)`` and the count of such rows."""
    return round_ratio(sum_h2, _col(count) * F.lit(200), places, mode)


def percent(part, whole, places: int = 1, mode: str = HALF_UP) -> Column:
    """``100 * part / whole`` rounded exactly."""
    return round_ratio(_col(part) * F.lit(100), whole, places, mode)


def round_decimal(c, places: int, mode: str = HALF_UP) -> Column:
    """Round an exact DECIMAL value and return it as DOUBLE."""
    fn = F.round if mode == HALF_UP else F.bround
    return fn(_col(c), places).cast("double")


# SQL text of the same rounding rules, for reference queries that state a
# result in plain SQL (integer division ``//`` and exact integer sums).
def sql_round_ratio(num: str, den: str, places: int = 0, mode: str = HALF_UP) -> str:
    scale = 10**places
    n = f"(({num}) * {scale})"
    d = f"({den})"
    a = f"abs{n}"
    if mode == HALF_UP:
        q = f"((2 * {a} + {d}) // (2 * {d}))"
    else:
        q0 = f"({a} // {d})"
        r2 = f"(2 * ({a} - {q0} * {d}))"
        q = f"({q0} + CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q0} % 2 = 1) THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * {q} AS DOUBLE) / CAST({scale} AS DOUBLE) END)"
    )


def sql_mean_mid(sum_h2: str, count: str, places: int, mode: str = HALF_UP) -> str:
    return sql_round_ratio(sum_h2, f"({count}) * 200", places, mode)


SQL_H2 = "(CAST(salary_min * 100 AS BIGINT) + CAST(salary_max * 100 AS BIGINT))"
