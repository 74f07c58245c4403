"""Spelling variants of names that normalise to the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_variants(df: DataFrame, column: str, key: Column, key_name: str,
                  count_name: str) -> DataFrame:
    """Raw values whose normalised key has at least two distinct raw spellings.

    Counts per raw value first (one row per distinct value), so the window
    that counts spellings per key sees only distinct values.
    """
    per_value = (df.where(F.col(column).isNotNull())
                 .groupBy(column).agg(F.count("*").alias(count_name))
                 .withColumn(key_name, key))
    spellings = F.count("*").over(Window.partitionBy(key_name))
    return (per_value.withColumn("_spellings", spellings)
            .where(F.col("_spellings") >= 2)
            .select(key_name, column, count_name))
