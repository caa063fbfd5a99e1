"""Exact rounding of ratios of integers.

Report figures are rounded on their exact value, not on a floating-point
approximation: 93 returns on 400 orders is 23.25 %, which rounds half away from
zero to 23.3 and half to even to 23.2. Dividing in doubles first would make such
ties land on either side at random, so every ratio here is formed from integer
counts or cents and rounded with integer arithmetic on ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

BIG = DecimalType(38, 0)


def cents(amount: Column) -> Column:
    """A ``decimal(_, 2)`` money value as an exact integer number of cents."""
    return (amount * 100).cast(BIG)


def _div(num: Column, den: Column) -> Column:
    """Exact integral quotient (truncated) of two integer-valued columns, as long."""
    return F.call_function("div", num, den)


def div_round_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer; ``den`` > 0.

    For ``n`` ≥ 0 the result is ``(2n + d) div 2d``, computed exactly on decimals.
    """
    n = F.abs(num.cast(BIG))
    d = den.cast(BIG)
    rounded = _div(2 * n + d, 2 * d)
    return F.when(num < 0, -rounded).otherwise(rounded)


def div_round_half_even(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to an integer; ``den`` > 0.

    Half away from zero, less one when the quotient is an exact tie that landed
    on an odd number.
    """
    n = F.abs(num.cast(BIG))
    d = den.cast(BIG)
    shifted = 2 * n + d
    up = _div(shifted, 2 * d)
    tie_on_odd = ((shifted % (2 * d)) == 0) & (F.pmod(up, F.lit(2)) == 1)
    rounded = F.when(tie_on_odd, up - 1).otherwise(up)
    return F.when(num < 0, -rounded).otherwise(rounded)


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``scale · num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` are integer-valued; the result is null when ``den`` is 0.
    """
    factor = scale * 10**places
    units = div_round_half_up(num.cast(BIG) * F.lit(factor).cast(BIG), den)
    return F.when(den != 0, units.cast("double") / float(10**places))


def ratio_half_even(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``scale · num / den`` rounded half to even to ``places`` decimals, as double.

    ``num`` and ``den`` are integer-valued; the result is null when ``den`` is 0.
    """
    factor = scale * 10**places
    units = div_round_half_even(num.cast(BIG) * F.lit(factor).cast(BIG), den)
    return F.when(den != 0, units.cast("double") / float(10**places))


def money_half_even(amount: Column, places: int) -> Column:
    """A decimal amount rounded half to even to ``places`` decimals, as double."""
    return F.bround(amount, places).cast("double")


def double_half_even(value: Column, places: int) -> Column:
    """A double scaled by ``10**places``, rounded half to even and scaled back.

    This is NumPy's rounding of floats. ``bround`` on a double would instead round
    the shortest decimal text of the double, so 1.015 would become 1.02 there but
    1.01 here.
    """
    factor = float(10**places)
    return F.rint(value * factor) / factor


# The same rounding written as DuckDB SQL text, for reference statements that
# check the Spark results independently.


def half_up_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """DuckDB text of ``ratio_half_up``: null when ``den`` is 0."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 10**places})"
    d = f"CAST({den} AS HUGEINT)"
    units = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"(CASE WHEN {d} <> 0 THEN CAST({units} AS DOUBLE) / CAST({10**places} AS DOUBLE) END)"


def half_even_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """DuckDB text of ``ratio_half_even``: null when ``den`` is 0."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 10**places})"
    d = f"CAST({den} AS HUGEINT)"
    shifted = f"(2 * abs({n}) + {d})"
    up = f"({shifted} // (2 * {d}))"
    even = f"({up} - CASE WHEN {shifted} % (2 * {d}) = 0 AND {up} % 2 = 1 THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * {even} AS DOUBLE) / CAST({10**places} AS DOUBLE) END)"


def cents_sql(amount: str) -> str:
    """DuckDB text of ``cents``."""
    return f"CAST({amount} * 100 AS HUGEINT)"
