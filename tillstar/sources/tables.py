"""Declared schemas of the seven source tables and a reader that enforces them.

Every table is read with its declared schema, never an inferred one, so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

BAKERY_LINES = T.StructType([
    T.StructField("ticket_number", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sale_datetime", T.TimestampNTZType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("article", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("sk_customer", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("sk_product", T.LongType()),
    T.StructField("product_name", T.StringType()),
])

DATE_DIM = T.StructType([
    T.StructField("sk_date", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year_week", T.StringType()),
])

CONVERSION_FACTS = T.StructType([
    T.StructField("conversion_id", T.LongType()),
    T.StructField("fk_customer", T.LongType()),
    T.StructField("conversion_date", T.DateType()),
    T.StructField("fk_conversion_date", T.IntegerType()),
    T.StructField("conversion_type", T.StringType()),
    T.StructField("conversion_channel", T.StringType()),
    T.StructField("order_number", T.LongType()),
])

ORDER_FACTS = T.StructType([
    T.StructField("order_number", T.LongType()),
    T.StructField("fk_customer", T.LongType()),
    T.StructField("fk_product", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("fk_order_date", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("price_paid", MONEY),
])

SALARY_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("page_offset", T.LongType()),
    T.StructField("page_limit", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "bakery_lines": BAKERY_LINES,
    "customer_dim": CUSTOMER_DIM,
    "product_dim": PRODUCT_DIM,
    "date_dim": DATE_DIM,
    "conversion_facts": CONVERSION_FACTS,
    "order_facts": ORDER_FACTS,
    "salary_pages": SALARY_PAGES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{tables_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
