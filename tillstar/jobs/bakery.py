"""Ready-to-run sales reports: each reads the ticket-line table from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import bakery
from tillstar.sources.storage import new_run_dir, store_and_read
from tillstar.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bakery_lines")


def article_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.article_price_range(_lines(spark, tables_dir))


def nth_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.nth_best_seller(_lines(spark, tables_dir))


def monthly_top_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.monthly_top_articles(_lines(spark, tables_dir))


def large_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.large_tickets(_lines(spark, tables_dir))


def daily_average_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.daily_average_revenue(_lines(spark, tables_dir))


def best_weekday_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.best_weekday_per_week(_lines(spark, tables_dir))


def article_peak_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.article_peak_times(_lines(spark, tables_dir))


def monthly_lowest_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.monthly_lowest_articles(_lines(spark, tables_dir))


def article_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.article_revenue_share(_lines(spark, tables_dir))


def monthly_order_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bakery.monthly_order_rate(_lines(spark, tables_dir))


BY_LINE = ["large_tickets", "article_peak_times"]
BY_DAY = ["article_price_range", "nth_best_seller", "monthly_top_articles", "daily_average_revenue",
          "best_weekday_per_week", "monthly_lowest_articles", "article_revenue_share", "monthly_order_rate"]
REPORTS = BY_DAY + BY_LINE


def bakery_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ten sales reports and store each as its own table.

    Eight of them share one stored roll-up by article and day; the two that
    need tickets or minutes read their own lines, so the line table is read
    three times.  The result lists report, row count and path, counted from
    the stored tables.
    """
    lines = _lines(spark, tables_dir)
    days = store_and_read(bakery.article_days(lines), "article_days")
    out = new_run_dir(spark, "bakery_reports")
    summary = None
    for name in REPORTS:
        path = f"{out}/{name}"
        getattr(bakery, name)(days if name in BY_DAY else lines).write.parquet(path)
        stored = spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("report"), "row_count", F.lit(path).alias("path"))
        summary = stored if summary is None else summary.unionByName(stored)
    return summary
