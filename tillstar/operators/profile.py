"""Per-column profiles of a table: completeness, types and summary statistics.

Numeric statistics come from one aggregation over the table (partial
aggregates merge map-side); exact quartiles come from a distributed
selection (``operators/quantiles.py``), never from one buffer per column.
Text statistics count each (column, value) pair once, then aggregate per
column: the value counts are the only shuffle, and the mode is found with
aggregations instead of a window over every value of a column.  The
one-row-per-column results are unpivoted with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.quantiles import exact_quantiles
from tillstar.sources.storage import store_and_read

PROFILE_COLUMNS = ["column_name", "count", "unique", "top", "freq", "mean", "std", "min",
                   "p25", "p50", "p75", "max"]

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type, non-NULL count and row count of every column."""
    counts = df.agg(F.count("*").alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_n{i}").alias("non_null_count"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows), F.col("_rows").alias("row_count"))


def _numeric_profile(df: DataFrame, columns: Sequence[str], exact: bool,
                     accuracy: int) -> DataFrame | None:
    if not columns:
        return None
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
        if not exact:
            aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    quartiles = [F.col(f"q{i}")[k].cast("double") if not exact else F.lit(None).cast("double")
                 for i in range(len(columns)) for k in range(3)]
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"), F.col(f"m{i}").alias("mean"),
        F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("std"),
        F.col(f"lo{i}").alias("min"), quartiles[3 * i].alias("p25"),
        quartiles[3 * i + 1].alias("p50"), quartiles[3 * i + 2].alias("p75"),
        F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)])
    stats = wide.select(F.inline(rows))
    if not exact:
        return stats
    # Exact quartiles by distributed selection over (column_name, value) pairs.
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in columns])))
    q = exact_quantiles(long, "value", ["column_name"], [0.25, 0.5, 0.75])
    wide_q = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return (stats.drop("p25", "p50", "p75").join(wide_q, "column_name", "left")
            .select(*PROFILE_COLUMNS))


def _text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    if not columns:
        return None
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns]))).where(F.col("value").isNotNull())
    counted = pairs.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    # The values are distinct by now.  The mode: the smallest in binary order of those with the top count.
    per_column = counted.groupBy("column_name").agg(
        F.sum("_n").alias("count"), F.count("*").alias("unique"), F.max("_n").alias("freq"),
        F.min_by("value", F.struct(-F.col("_n"), F.col("value"))).alias("top"))
    nulls = [F.lit(None).cast("double").alias(n)
             for n in ("mean", "std", "min", "p25", "p50", "p75", "max")]
    return per_column.select("column_name", F.col("count").cast("bigint"), "unique", "top", "freq", *nulls)


def _count_only(df: DataFrame, columns: Sequence[str]) -> DataFrame | None:
    if not columns:
        return None
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
        F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("bigint").alias("freq"),
        *[F.lit(None).cast("double").alias(n)
          for n in ("mean", "std", "min", "p25", "p50", "p75", "max")])
        for i, c in enumerate(columns)])
    return counts.select(F.inline(rows))


def describe_columns(df: DataFrame, exact: bool = True, accuracy: int = 10_000,
                     persist_input: bool = False) -> DataFrame:
    """Per-column statistics: count for every column; for numbers mean, sample
    deviation (NULL below two values), min, quartiles by linear interpolation
    and max; for text distinct count, mode (ties to the smallest value) and its
    frequency.  Other types get the count only.  NULLs are ignored.

    With ``exact=False`` quartiles come from ``percentile_approx``: one pass
    over the numbers with bounded memory, for dashboards over very large loads.

    The input feeds several aggregations.  ``persist_input`` keeps it on the
    executors while the (small) profile is computed and stored, which pays
    off when the input is expensive to derive (parsed JSON); for a plain
    Parquet scan, re-reading the pruned columns is cheaper.
    """
    if persist_input:
        source = df.persist(StorageLevel.MEMORY_AND_DISK)
        profile = store_and_read(describe_columns(source, exact, accuracy), "profile")
        source.unpersist()
        return profile
    numeric, text, other = [], [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
        elif isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType)):
            text.append(f.name)
        else:
            other.append(f.name)
    parts = [p for p in (_numeric_profile(df, numeric, exact, accuracy),
                         _text_profile(df, text),
                         _count_only(df, other)) if p is not None]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    order = {c: i for i, c in enumerate(df.columns)}
    position = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return (result.withColumn("_pos", position[F.col("column_name")])
            .orderBy("_pos").select(*PROFILE_COLUMNS))
