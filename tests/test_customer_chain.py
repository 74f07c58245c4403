import pytest
from pyspark.sql import functions as F

from tillstar.jobs import customers as jobs
from tillstar.plans.equivalent_sql import equivalent_sql

from compare import assert_same_rows, duckdb_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elapsed_weeks_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.elapsed_weeks(spark, tables), equivalent_sql("elapsed_weeks"), tables)


def test_customer_360_sorted_and_typed(spark, sf001):
    df = jobs.customer_360(spark, sf001)
    types = dict(df.dtypes)
    assert types["cum_revenue"] == "decimal(32,2)"
    assert types["loyalty"] == "bigint"
    assert types["week_counter"] == "int"
    rows = df.select("customer_id", "conversion_date", "order_week").collect()
    keys = [tuple(r) for r in rows]
    assert keys == sorted(keys)


def test_weekly_active_customers_within_two_percent(spark, sf001):
    got = {r.year_week: r.approx_customers
           for r in jobs.weekly_active_customers_approx(spark, sf001).collect()}
    _, exact = duckdb_rows("""
        SELECT dd.year_week, count(DISTINCT cd.customer_id)
        FROM order_facts o JOIN customer_dim cd ON o.fk_customer = cd.sk_customer
        JOIN date_dim dd ON o.fk_order_date = dd.sk_date
        WHERE dd.year_week IS NOT NULL GROUP BY 1""", sf001)
    assert set(got) == {w for w, _ in exact}
    for week, n in exact:
        assert abs(got[week] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_equal_grouping_the_weekly_view(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    view = jobs.customer_360(spark, tables).cache()
    counts = [F.count("*").alias("customer_weeks"), F.count("grand_total").alias("active_weeks")]
    by_channel = view.groupBy("conversion_channel", "conversion_type").agg(
        F.count_distinct("conversion_id").alias("conversions"), *counts, F.sum("total_paid").alias("revenue"))
    by_customer = view.groupBy("customer_id").agg(
        F.count_distinct("conversion_id").alias("conversions"), F.min("conversion_date").alias("first_conversion_date"),
        *counts, F.sum("total_paid").alias("lifetime_paid"))
    for got, expected in ((jobs.conversion_channel_revenue(spark, tables), by_channel),
                          (jobs.customer_lifetime_summary(spark, tables), by_customer)):
        assert got.dtypes == expected.dtypes
        assert normalise(got.collect()) == normalise(expected.collect())
    view.unpersist()
