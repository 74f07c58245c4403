"""Exact money arithmetic.

Money stays decimal end to end.  Ratios are computed from exact integer
operands and rounded once, half away from zero, so a percentage is never
rounded twice (a decimal quotient rounded to 6 places and then to 2 can carry
into the wrong cent).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """``quantity * unit_price``; NULL when either side is NULL."""
    return F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)


def _as_hundredths(x: Column) -> Column:
    """An operand with at most two decimals, scaled to an exact integer."""
    return (x.cast("decimal(38,2)") * F.lit(100).cast("decimal(3,0)")).cast("decimal(38,0)")


def exact_ratio(numerator: Column, denominator: Column, scale: int,
                multiplier: int = 1) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero to ``scale``.

    Operands are integers or decimals with at most two places.  With ``n`` and
    ``d`` the operands in hundredths and ``f = 10^scale * multiplier``, the
    result is ``sign(n*d) * floor((2|n|f + |d|) / 2|d|) / 10^scale``, an exact
    integer computation.  A zero or NULL operand on the bottom gives NULL.
    """
    n = _as_hundredths(numerator)
    d = _as_hundredths(denominator)
    factor = F.lit(2 * (10 ** scale) * multiplier).cast("decimal(20,0)")
    top = F.abs(n) * factor + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast("decimal(1,0)")
    magnitude = F.call_function("div", top, bottom)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    unit = F.lit(10 ** scale).cast(f"decimal({scale + 1},0)")
    value = (signed.cast("decimal(38,0)") / unit).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def rint_places(x: Column, places: int) -> Column:
    """Round a double half to even to ``places`` decimals as ``rint(x * 10^p) / 10^p``."""
    factor = float(10 ** places)
    return F.rint(x * F.lit(factor)) / F.lit(factor)


def decimal_mean(total: Column, count: Column, scale: int) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to ``scale`` places."""
    return exact_ratio(total, count, scale)
