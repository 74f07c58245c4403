"""Properties checked against brute-force Python on generated inputs."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from tillstar.functions.money import exact_ratio, rint_places
from tillstar.jobs import customers
from tillstar.operators.quantiles import exact_quantiles


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(5)
    pairs = [(Decimal(rng.randint(-10**9, 10**9)) / 100, Decimal(rng.randint(-10**7, 10**7)) / 100)
             for _ in range(3000)]
    pairs += [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
              (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00"))]
    df = spark.createDataFrame(pairs, "n decimal(20,2), d decimal(20,2)")
    got = df.select("n", "d", exact_ratio(F.col("n"), F.col("d"), 2, multiplier=100)
                    .alias("r")).collect()
    for row in got:
        if row.n is None or row.d == 0:
            assert row.r is None
            continue
        q = row.n * 100 / row.d
        exact = (abs(row.n) * 100 / abs(row.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row.r == (exact if q >= 0 else -exact), (row.n, row.d, row.r)


def test_rint_places_is_half_to_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,), (2.5,), (-0.0625,)], "x double")
    got = [r[0] for r in df.select(rint_places(F.col("x"), 3)).collect()]
    assert got == [0.062, 0.064, 2.5, -0.062]


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(11)
    rows = []
    for g in range(6):
        size = [1, 2, 7, 50, 400, 3000][g]
        rows += [(g, float(rng.randint(-20, 200))) for _ in range(size)]
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, "x", ["g"], probs, 5).collect()}
    for g in range(6):
        values = np.array([x for gg, x in rows if gg == g])
        for q in probs:
            assert abs(got[(g, q)] - np.quantile(values, q)) < 1e-9


def test_weekly_view_laws(spark, sf001):
    view = customers.customer_360(spark, sf001).cache()
    # week_counter runs 1..n within each (customer, conversion date)
    runs = view.groupBy("customer_id", "conversion_date").agg(
        F.count("*").alias("n"), F.min("week_counter").alias("lo"),
        F.max("week_counter").alias("hi"), F.count_distinct("week_counter").alias("k"))
    assert runs.where("lo != 1 OR hi != n OR k != n").count() == 0
    # the last lifetime total equals the sum of weekly amounts paid
    last = view.groupBy("customer_id").agg(
        F.max_by("cum_revenue_lifetime", "order_week").alias("last"),
        F.sum("total_paid").alias("paid"),
        F.count_distinct("conversion_id", "order_week").alias("distinct_rows"),
        F.count("*").alias("rows"))
    simple = last.where("distinct_rows = rows")
    assert simple.where("coalesce(last, 0) != paid").count() == 0
    view.unpersist()
