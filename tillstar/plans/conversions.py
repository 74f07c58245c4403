"""Conversions derived from the order history, and how soon the next one follows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def conversions_from_orders(orders: DataFrame, customers: DataFrame, idle_days: int = 91) -> DataFrame:
    """Activations and reactivations: order days that are a customer's first or follow a long pause.

    A pause is long if it exceeds ``idle_days``.  Orders shrink to one row per customer and
    day before they are joined and windowed, so repeated orders and busy accounts cost little.
    Besides the conversion, a row names the keys of its first order's customer and date.
    """
    first = F.min(F.struct("order_number", "fk_customer", "fk_order_date")).alias("first")
    days = (orders.groupBy("fk_customer", "order_date").agg(first)
            .join(customers.select("sk_customer", "customer_id"), F.col("fk_customer") == F.col("sk_customer"))
            .groupBy("customer_id", "order_date").agg(F.min("first").alias("first")))
    history = Window.partitionBy("customer_id").orderBy("order_date")
    pause = F.datediff("order_date", F.lag("order_date").over(history))
    converts = (pause.isNull() | (pause > idle_days)).cast("int")
    return (days.withColumn("converts", converts)
            .withColumn("recurrence", F.sum("converts").over(history).cast("int"))
            .groupBy("customer_id", "recurrence")
            .agg(F.min(F.struct("order_date", "first")).alias("start"), F.max("order_date").alias("last_order_date"))
            .select("customer_id", F.col("start.order_date").alias("conversion_date"), "recurrence",
                    F.when(F.col("recurrence") == 1, "activation").otherwise("reactivation").alias("conversion_type"),
                    F.col("start.first.order_number").alias("order_number"), "last_order_date",
                    F.col("start.first.fk_customer").alias("fk_customer"),
                    F.col("start.first.fk_order_date").alias("fk_conversion_date")))


def as_conversion_facts(conversions: DataFrame) -> DataFrame:
    """Derived conversions in the layout of ``conversion_facts``; the channel is unknown.

    The id is made of customer and day, so a conversion keeps it in later runs.
    """
    return conversions.select(
        (F.col("customer_id") * 100_000 + F.unix_date("conversion_date")).alias("conversion_id"),
        "fk_customer", "conversion_date", "fk_conversion_date", "conversion_type",
        F.lit(None).cast("string").alias("conversion_channel"), "order_number")


def reactivation_timing(sequence: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of conversions followed by another within so many weeks, per channel (Kaplan-Meier).

    A conversion without a successor by ``as_of`` counts as at risk only for the weeks it was observed.
    """
    followed = F.coalesce(F.col("next_conversion_date") <= F.lit(as_of), F.lit(False))
    until = F.when(followed, F.col("next_conversion_date")).otherwise(F.lit(as_of))
    weeks = (sequence.filter(F.col("conversion_date") <= F.lit(as_of))
             .groupBy("conversion_channel",
                      F.floor(F.datediff(until, "conversion_date") / 7).cast("int").alias("week"))
             .agg(F.count("*").alias("ended"), F.count_if(followed).alias("reactivated")))
    channel = Window.partitionBy("conversion_channel")
    lasting = F.sum("ended").over(channel.orderBy(F.desc("week")))
    waiting = F.product(1 - F.col("reactivated") / F.col("at_risk")).over(channel.orderBy("week"))
    return (weeks.withColumn("at_risk", lasting).withColumn("reactivated_share", 1 - waiting)
            .filter("reactivated > 0")
            .select("conversion_channel", "week", "at_risk", "reactivated", "reactivated_share"))
