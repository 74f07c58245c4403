"""Competition ranking of aggregated groups.

Ranks follow SQL ``RANK()``: 1 plus the number of rows strictly ahead, with
gaps after ties.  NULL counts as the largest value, so it leads a descending
order and trails an ascending one.  A filter on the rank after this lets
Catalyst insert a partial per-partition limit (``WindowGroupLimit``) before
the shuffle, so even one huge group ships only its top rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order_col: str, descending: bool) -> Column:
    c = F.col(order_col)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def with_rank(df: DataFrame, partition_cols: Sequence[str], order_col: str,
              descending: bool = True, name: str = "rank") -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(_order(order_col, descending))
    return df.withColumn(name, F.rank().over(window))


def top_ranked(df: DataFrame, partition_cols: Sequence[str], order_col: str, k: int,
               descending: bool = True, name: str = "rank") -> DataFrame:
    """Rows ranked ``<= k`` within each partition; ties can give more than ``k``."""
    return with_rank(df, partition_cols, order_col, descending, name).where(F.col(name) <= k)


def exactly_ranked(df: DataFrame, partition_cols: Sequence[str], order_col: str, n: int,
                   descending: bool = True, name: str = "rank") -> DataFrame:
    """Rows ranked exactly ``n``; empty when a tie ahead skips rank ``n``."""
    return with_rank(df, partition_cols, order_col, descending, name).where(F.col(name) == n)
