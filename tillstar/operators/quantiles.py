"""Exact quantiles by distributed selection.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a large group (or a whole-column
profile of a big table).  Here the values are counted per distinct value,
range-partitioned and sorted across the cluster, and each value's rank range
comes from prefix sums: a running count inside each partition plus the
counts of the partitions before it (one small row per group and partition).
The values at the two ranks around ``p * (n - 1)`` are picked with an
equi-join and interpolated linearly, which is the usual definition (the
default of pandas and of Spark's ``percentile``).

No step holds a whole group: sorting spills, and a hot group is spread over
as many range partitions as its values need.  The range-partitioned counts
are written once to the shared folder, because range bounds come from
sampling and every branch of the computation must agree on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.storage import store_and_read


def exact_quantiles(df: DataFrame, value: str, group_cols: Sequence[str],
                    probs: Sequence[float], partitions: int | None = None) -> DataFrame:
    """``(group_cols..., q, value)`` with the linear-interpolation quantile of ``value``
    for each probability ``q`` in ``probs``; NULL values are ignored."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One non-NULL key per group, so joins match NULL group values too.
    key = F.struct(*[F.col(g) for g in group_cols]) if group_cols else F.struct(F.lit(0))
    groups = ["_g"]
    values = (df.where(F.col(value).isNotNull())
              .select(key.alias("_g"), F.col(value).cast("double").alias("_v")))
    counted = values.groupBy(*groups, "_v").agg(F.count("*").alias("_c"))
    ranged = (counted.repartitionByRange(n_parts, *groups, "_v")
              .withColumn("_pid", F.spark_partition_id()))
    # Range bounds come from sampling, so every read of ``ranged`` must see the
    # same partition ids: store it once in the shared folder and read it back.
    ranged = store_and_read(ranged, "quantile_ranks")
    within = Window.partitionBy("_pid", *groups).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_run", F.sum("_c").over(within))
    # Counts of each group in each partition; prefix over partitions gives the offsets.
    per_part = ranged.groupBy(*groups, "_pid").agg(F.sum("_c").alias("_pc"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_part.select(*groups, "_pid",
                              F.coalesce(F.sum("_pc").over(before), F.lit(0)).alias("_off"),
                              F.sum("_pc").over(Window.partitionBy(*groups)).alias("_n"))
    ranks = (ranged.join(offsets.drop("_n"), [*groups, "_pid"])
             .select(*groups, "_pid", "_v", (F.col("_run") + F.col("_off")).alias("_end"),
                     (F.col("_run") + F.col("_off") - F.col("_c")).alias("_start")))
    # Target ranks (0-based) per group and probability: one small row each.
    sizes = offsets.select(*groups, "_n").distinct()
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    pos = F.col("q") * (F.col("_n") - 1)
    targets = (sizes.select(*groups, "_n", F.explode(probs_col).alias("q"))
               .select(*groups, "q", F.floor(pos).cast("long").alias("_k_lo"),
                       F.ceil(pos).cast("long").alias("_k_hi"),
                       (pos - F.floor(pos)).alias("_frac")))

    def value_at(rank_col: str, name: str) -> DataFrame:
        # Find the partition holding the rank (small x small join on the groups),
        # then look the value up inside that partition only.
        part = offsets.select(*groups, "_pid", "_off", "_n")
        located = (targets.select(*groups, "q", rank_col)
                   .join(part, groups)
                   .where((F.col(rank_col) >= F.col("_off")))
                   .groupBy(*groups, "q", rank_col).agg(F.max("_pid").alias("_pid")))
        hit = (located.join(ranks, [*groups, "_pid"])
               .where((F.col(rank_col) >= F.col("_start")) & (F.col(rank_col) < F.col("_end"))))
        return hit.select(*groups, "q", F.col("_v").alias(name))

    lo = value_at("_k_lo", "_vlo")
    hi = value_at("_k_hi", "_vhi")
    keys = [*groups, "q"]
    result = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")
    return (targets.join(lo, keys).join(hi, keys)
            .select(*[F.col("_g").getField(g).alias(g) for g in group_cols], "q",
                    result.alias("value")))
