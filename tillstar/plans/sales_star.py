"""A sales star schema loaded from till uploads.

``lines``     the latest version of every uploaded ticket line
``articles``  one row per article, however its name was typed
``dates``     every sale date
``sales``     line facts that refer to both by key

A load writes all four tables to a new folder.  Naming the folder of an earlier
load continues it: its lines are merged with the new uploads, and its articles
keep their keys, sold since or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_revenue
from tillstar.functions.text import upper_key
from tillstar.sinks.tables import merge_line_uploads, write_parquet


def article_dimension(lines: DataFrame) -> DataFrame:
    """``article_id, article_key, article_name``, named by the most frequent spelling (then the smallest)."""
    spelled = (lines.filter("article IS NOT NULL").groupBy("article").agg(F.count("*").alias("n"))
               .withColumn("article_key", upper_key("article")))
    usual = F.min(F.struct(-F.col("n"), F.col("article").alias("name")))
    return spelled.groupBy("article_key").agg(usual.alias("usual")).select(
        F.xxhash64("article_key").alias("article_id"), "article_key", F.col("usual.name").alias("article_name"))


def date_dimension(lines: DataFrame) -> DataFrame:
    """``sk_date`` (yyyyMMdd) and ``date`` of every day with a sale."""
    return lines.select(_date_key().alias("sk_date"), F.to_date("sale_datetime").alias("date")).distinct()


def sales_facts(lines: DataFrame) -> DataFrame:
    """One fact per line; a line without an article refers to none."""
    article_id = F.when(F.col("article").isNotNull(), F.xxhash64(upper_key("article")))
    return lines.select("ticket_number", "line_no", _date_key().alias("sk_date"), article_id.alias("article_id"),
                        "quantity", "unit_price", line_revenue().alias("revenue"))


def check_star(sales: DataFrame, articles: DataFrame, dates: DataFrame) -> None:
    """Raise if a fact lacks a dimension row, or if two articles share a key."""
    shared = articles.groupBy("article_id").count().filter("count > 1").count()
    undated = sales.join(dates, "sk_date", "left_anti").count()
    unnamed = sales.filter("article_id IS NOT NULL").join(articles, "article_id", "left_anti").count()
    if shared or undated or unnamed:
        raise ValueError(f"{undated} sales without a date row, {unnamed} without an article row, "
                         f"{shared} article keys used twice")


def load_star(spark: SparkSession, uploads: DataFrame, folder: str, earlier: str | None = None) -> DataFrame:
    """Load ``uploads`` on top of the star in ``earlier`` into ``folder``; return the sales with date and article."""
    before = spark.read.parquet(f"{earlier}/lines") if earlier else None
    lines = merge_line_uploads(spark, uploads, f"{folder}/lines", before)
    articles = article_dimension(lines)
    if earlier:
        known = spark.read.parquet(f"{earlier}/articles")
        articles = articles.unionByName(known.join(articles, "article_id", "left_anti"))
    tables = {"articles": articles, "dates": date_dimension(lines), "sales": sales_facts(lines)}
    articles, dates, sales = (spark.read.parquet(write_parquet(table, f"{folder}/{name}"))
                              for name, table in tables.items())
    check_star(sales, articles, dates)
    return sales.join(dates, "sk_date").join(articles, "article_id", "left").select(
        "ticket_number", "line_no", "sk_date", "article_key", "article_name", "quantity", "unit_price", "revenue")


def _date_key():
    return F.date_format("sale_datetime", "yyyyMMdd").cast("int")
