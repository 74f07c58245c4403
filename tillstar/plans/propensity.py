"""Chance that a converted customer orders in the 13 weeks after a cut-off date.

Features (per natural ``customer_id``, all versions together) use only facts
dated on or before the cut-off: recency and frequency of orders, amounts
paid, active weeks, number of conversions and time since the last one.

The model is a Spark ML logistic regression trained on an earlier cut-off
(``as_of`` minus the horizon) whose 13-week outcome is already known, so no
fact after ``as_of`` is ever read for training or scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.storage import store_and_read

HORIZON_DAYS = 91
FEATURES = ["days_since_order", "orders_13w", "orders_52w", "orders_all", "paid_52w",
            "active_weeks_13w", "conversions", "days_since_conversion", "log_paid_all"]


def population(conversions: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """customer_id values with at least one conversion dated on or before ``cutoff``."""
    return (conversions.where(F.col("conversion_date") <= F.lit(cutoff))
            .join(customers.select("sk_customer", "customer_id"),
                  F.col("fk_customer") == F.col("sk_customer"))
            .groupBy("customer_id")
            .agg(F.count("*").alias("conversions"),
                 F.max("conversion_date").alias("_last_conversion")))


def features(conversions: DataFrame, orders: DataFrame, customers: DataFrame,
             cutoff: dt.date) -> DataFrame:
    cut = F.lit(cutoff)
    people = population(conversions, customers, cutoff)
    keys = customers.select("sk_customer", "customer_id")
    past = (orders.where(F.col("order_date") <= cut)
            .join(keys, F.col("fk_customer") == F.col("sk_customer"))
            .select("customer_id", "order_date", "price_paid"))
    recent13 = F.col("order_date") > F.date_sub(cut, HORIZON_DAYS)
    recent52 = F.col("order_date") > F.date_sub(cut, 364)
    activity = past.groupBy("customer_id").agg(
        F.max("order_date").alias("_last_order"),
        F.count_if(recent13).alias("orders_13w"),
        F.count_if(recent52).alias("orders_52w"),
        F.count("*").alias("orders_all"),
        F.sum(F.when(recent52, F.col("price_paid"))).cast("double").alias("paid_52w"),
        F.sum("price_paid").cast("double").alias("_paid_all"),
        F.count_distinct(F.when(recent13, F.date_trunc("week", "order_date"))).alias(
            "active_weeks_13w"))
    joined = people.join(activity, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.datediff(cut, "_last_order"), F.lit(3650)).cast("double")
        .alias("days_since_order"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
          for c in ("orders_13w", "orders_52w", "orders_all", "paid_52w", "active_weeks_13w")],
        F.col("conversions").cast("double").alias("conversions"),
        F.datediff(cut, "_last_conversion").cast("double").alias("days_since_conversion"),
        F.log1p(F.greatest(F.coalesce(F.col("_paid_all"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_paid_all"))


def labels(orders: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """1 for customer_id values with any order dated in [start, end]."""
    return (orders.where(F.col("order_date").between(F.lit(start), F.lit(end)))
            .join(customers.select("sk_customer", "customer_id"),
                  F.col("fk_customer") == F.col("sk_customer"))
            .select("customer_id").distinct().withColumn("label", F.lit(1.0)))


def fit(conversions: DataFrame, orders: DataFrame, customers: DataFrame,
        as_of: dt.date) -> PipelineModel:
    """Train on the cut-off one horizon earlier, labelled by the horizon that ends at ``as_of``."""
    train_cut = as_of - dt.timedelta(days=HORIZON_DAYS)
    train = (features(conversions, orders, customers, train_cut)
             .join(labels(orders, customers, train_cut + dt.timedelta(days=1), as_of),
                   "customer_id", "left")
             .withColumn("label", F.coalesce(F.col("label"), F.lit(0.0))))
    train = store_and_read(train, "propensity_training")  # every stage and iteration reads it
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    return pipeline.fit(train)


def score(model: PipelineModel, conversions: DataFrame, orders: DataFrame,
          customers: DataFrame, as_of: dt.date) -> DataFrame:
    scored = model.transform(store_and_read(features(conversions, orders, customers, as_of), "propensity_features"))
    return scored.select("customer_id",
                         vector_to_array("probability")[1].alias("score"))


def customer_reactivation_propensity(conversions: DataFrame, orders: DataFrame,
                                     customers: DataFrame, as_of: dt.date,
                                     model_path: str | None = None) -> DataFrame:
    """Scores in [0, 1] for every converted customer; the fitted model is saved to
    ``model_path`` when given."""
    model = fit(conversions, orders, customers, as_of)
    if model_path:
        model.write().save(model_path)
    return score(model, conversions, orders, customers, as_of)
