"""Reusable cleaning steps for text columns loaded from APIs and files.

All are column expressions (no UDFs), so they run inside whole-stage code
generation and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import rint_places
from tillstar.functions.text import trim_spaces

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte")


def strip_characters(df: DataFrame, columns: Iterable[str], chars: str = "$,") -> DataFrame:
    """Remove every occurrence of each character in ``chars`` from ``columns``.

    Literal characters, not a pattern (a bare ``$`` in a regular expression
    would remove nothing).  NULL stays NULL; nothing else changes.
    """
    return df.withColumns({c: F.translate(F.col(c), chars, "") for c in columns})


def malformed(text: Column, dtype: str) -> Column:
    """Non-blank text that does not read as a number of ``dtype``'s kind."""
    pattern = INTEGRAL_PATTERN if dtype.lower() in _INTEGRAL_TYPES else DECIMAL_PATTERN
    t = trim_spaces(text)
    return t.isNotNull() & (t != "") & ~t.rlike(pattern)


def parse_number(text: Column, dtype: str) -> Column:
    """Text to ``dtype``: surrounding white space ignored; NULL, blank or malformed gives NULL.

    Integral types accept ``2022`` and ``2022.0`` but not ``2022.5``.
    """
    t = trim_spaces(text)
    if dtype.lower() in _INTEGRAL_TYPES:
        return F.when(t.rlike(INTEGRAL_PATTERN),
                      t.try_cast("decimal(38,10)").try_cast(dtype))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def cast_numeric(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Convert text columns to numbers.

    ``types`` maps column to Spark type.  With ``strict`` a malformed value
    fails the job with an error naming the column and the value; otherwise it
    becomes NULL.
    """
    out = {}
    for col, dtype in types.items():
        parsed = parse_number(F.col(col), dtype)
        if strict:
            parsed = F.when(malformed(F.col(col), dtype),
                            F.raise_error(F.concat(F.lit(f"malformed {col}: "), F.col(col)))
                            ).otherwise(parsed)
        out[col] = parsed
    return df.withColumns(out)


def add_percentage(df: DataFrame, numerator: str, denominator: str, name: str,
                   scale: int = 3) -> DataFrame:
    """``numerator / denominator * 100`` in doubles, rounded half to even to ``scale``
    places; NULL when either side is NULL or the denominator is 0."""
    num, den = F.col(numerator).cast("double"), F.col(denominator).cast("double")
    ratio = F.when(den != 0, num / den * F.lit(100.0))
    return df.withColumn(name, rint_places(ratio, scale))


def tail_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the greatest non-NULL ``order_by``, in ascending order.

    A top-n: each partition keeps its own n largest before one small merge.
    """
    last = df.where(F.col(order_by).isNotNull()).orderBy(F.col(order_by).desc()).limit(n)
    return last.orderBy(order_by)
