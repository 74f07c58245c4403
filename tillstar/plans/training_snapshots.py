"""A training table for customer models that never looks ahead.

Every conversion and order is sent to the few month ends that it touches, so
no customer's history is joined with their snapshots; what was known by a month end is a
running total over months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.spreading import partitions_for

ORDERS_PER_TASK = 100_000
MONEY = "decimal(22,2)"


def _month_ends(first: Column, last: Column) -> Column:
    """The last days of months within ``[first, last]``."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.filter(F.transform(months, F.last_day), lambda day: day.between(first, last))


def training_snapshots(conversions: DataFrame, orders: DataFrame, customers: DataFrame, as_of: dt.date,
                       days: int = 91) -> DataFrame:
    """One row per customer and month end from the first conversion to ``as_of``.

    Features count facts dated up to the month end; ``paid_next_91`` sums the
    ``days`` after it and is NULL if they are not over by ``as_of``.  Facts of
    unknown customers drop out, and repeated order rows count once.

    A customer's facts meet in one task before they are sent to their month
    ends.  The number of tasks follows the number of orders, so none grows with the tables.
    """
    tasks = partitions_for(orders, ORDERS_PER_TASK)
    people = customers.select("sk_customer", "customer_id")
    converted = conversions.join(people, F.col("fk_customer") == F.col("sk_customer"))
    paid = orders.distinct().join(people, F.col("fk_customer") == F.col("sk_customer"))
    day, end = F.col("order_date"), F.lit(as_of)

    wanted = (converted.groupBy("customer_id").agg(F.min("conversion_date").alias("first"))
              .where(F.col("first") <= end)
              .select("customer_id", F.explode(_month_ends(F.col("first"), end)).alias("snapshot_date"),
                      F.lit(True).alias("wanted")))
    won = (converted.groupBy("customer_id", F.last_day("conversion_date").alias("snapshot_date"))
           .agg(F.count("*").alias("won"),
                F.max(F.struct("conversion_date", "conversion_id", "conversion_channel")).alias("latest")))
    touched = F.concat(
        F.array(F.struct(F.last_day(day).alias("snapshot_date"), F.lit("month").alias("part"))),
        F.transform(_month_ends(day, F.date_add(day, days - 1)),
                    lambda s: F.struct(s.alias("snapshot_date"), F.lit("recent").alias("part"))),
        F.transform(_month_ends(F.date_sub(day, days), F.date_sub(day, 1)),
                    lambda s: F.struct(s.alias("snapshot_date"), F.lit("next").alias("part"))))

    def of(part: str, column: str) -> Column:
        return F.when(F.col("part") == part, F.col(column))

    spent = (paid.select("customer_id", "order_number", "order_date", "price_paid").repartition(tasks, "customer_id")
             .select("*", F.inline(touched))
             .groupBy("customer_id", "snapshot_date")
             .agg(F.sum(of("month", "price_paid")).alias("month_paid"), F.max(of("month", "order_date")).alias("ordered"),
                  F.count_distinct(of("recent", "order_number")).alias("recent_orders"),
                  F.sum(of("recent", "price_paid")).alias("recent_paid"), F.sum(of("next", "price_paid")).alias("next_paid")))
    months = (wanted.unionByName(won, allowMissingColumns=True).unionByName(spent, allowMissingColumns=True)
              .repartition(tasks, "customer_id").groupBy("customer_id", "snapshot_date")
              .agg(*[F.max(c).alias(c) for c in ("wanted", "won", "latest", "month_paid", "ordered", "recent_orders",
                                                 "recent_paid", "next_paid")]))
    so_far = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)

    def money(amount: Column) -> Column:
        return F.coalesce(amount, F.lit(0)).cast(MONEY)

    known = months.select(
        "*", F.sum("won").over(so_far).alias("conversions"), F.max("latest").over(so_far).alias("last"),
        F.max("ordered").over(so_far).alias("last_order"), F.sum("month_paid").over(so_far).alias("all_paid"))
    return known.where("wanted").select(
        "customer_id", "snapshot_date", "conversions",
        F.date_diff("snapshot_date", "last.conversion_date").alias("days_since_conversion"),
        F.col("last.conversion_channel").alias("last_channel"),
        F.date_diff("snapshot_date", "last_order").alias("days_since_order"),
        F.coalesce("recent_orders", F.lit(0)).cast("bigint").alias("orders_91"),
        money(F.col("recent_paid")).alias("paid_91"), money(F.col("all_paid")).alias("paid_total"),
        F.when(F.date_add("snapshot_date", days) <= end, money(F.col("next_paid"))).alias("paid_next_91"))
