"""Column profiles that add up: summarise each load once, then merge the summaries.

A summary row holds, for one load and column, exact counts and bounds and two
mergeable sketches: one of the distinct values, one of their ranks.  The
profile of everything loaded so far comes from stored summaries alone, so its
cost does not grow with the rows of earlier loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISTINCT_BITS = 16   # relative standard error of distinct counts: about 0.4%
RANK_K = 1000        # rank error of quartiles: about 0.3% of the values
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise(df: DataFrame, load: Column) -> DataFrame:
    """One row per value of ``load`` and column of ``df``, from a single pass with map-side merging.

    Columns that are not numbers have no bounds and no rank sketch; neither
    have columns without values.
    """
    aggregates, rows = [F.count("*").alias("rows")], []
    for i, field in enumerate(df.schema.fields):
        value = F.col(f"`{field.name}`")
        parts = {"non_null_count": F.count(value),
                 "distinct_sketch": F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS)}
        if isinstance(field.dataType, T.NumericType):
            number = value.cast("double")
            parts |= {"min_value": F.min(number), "max_value": F.max(number),
                      "rank_sketch": F.kll_sketch_agg_double(number, RANK_K)}
        aggregates.append(F.struct(*[part.alias(name) for name, part in parts.items()]).alias(f"c{i}"))
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"),
            *[(F.col(f"c{i}.{name}") if name in parts else F.lit(None)).cast(kind).alias(name)
              for name, kind in (("non_null_count", "bigint"), ("distinct_sketch", "binary"), ("min_value", "double"),
                                 ("max_value", "double"), ("rank_sketch", "binary"))]))
    return df.groupBy(load.alias("load")).agg(*aggregates).select("load", F.inline(F.array(*rows)))


def _merged() -> dict[str, Column]:
    return {"row_count": F.sum("row_count"), "non_null_count": F.sum("non_null_count"),
            "distinct_sketch": F.hll_union_agg("distinct_sketch"), "min_value": F.min("min_value"),
            "max_value": F.max("max_value"), "rank_sketch": F.kll_merge_agg_double("rank_sketch", RANK_K)}


def merge(summaries: DataFrame) -> DataFrame:
    """One summary per load and column from several, such as those of a load that came in parts."""
    return summaries.groupBy("load", "column_name").agg(*[c.alias(name) for name, c in _merged().items()])


def profiles(summaries: DataFrame) -> DataFrame:
    """Profile of each load (scope ``load``) and of all loads up to it (scope ``total``).

    Expects one summary per load and column.  The running totals merge one
    summary after the other, each column by itself.
    """
    so_far = Window.partitionBy("column_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    totals = summaries.select("load", "column_name", *[c.over(so_far).alias(name) for name, c in _merged().items()])
    both = (summaries.withColumn("scope", F.lit("load"))
            .unionByName(totals.withColumn("scope", F.lit("total"))))
    ranked = F.col("min_value").isNotNull()
    return both.select(
        "load", "scope", "column_name", "row_count", "non_null_count",
        F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct"), "min_value",
        *[F.when(ranked, F.kll_sketch_get_quantile_double("rank_sketch", F.lit(q))).alias(name)
          for name, q in QUARTILES.items()], "max_value")
