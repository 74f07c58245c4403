"""Streaming daily quantity and revenue per article from till uploads.

Event time is ``sale_datetime``.  A line arriving more than ``lateness_hours``
after its sale is late and ignored.  Each (ticket_number, line_no) counts once,
as its earliest on-time version; among versions arriving at the same instant
the one with the smallest quantity (NULL lowest), then smallest unit price.

The stream itself only drops late lines and appends the rest to a table
partitioned by sale day.  Structured Streaming's checkpoint and file sink make
that exactly-once across stops and replays.  The totals are an ordinary query
over this table, so they can't drift from it, and a filter on ``sale_day``
reads only those days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_revenue
from tillstar.sources.tables import BAKERY_LINES

INTAKE_BYTES = "16m"  # of an upload file to a task, some two million lines
KEYS = ["ticket_number", "line_no"]


def on_time(lateness_hours: float = 48.0) -> Column:
    allowance = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_hours * 3600))
    return F.col("received_at") <= F.col("sale_datetime") + allowance


def first_on_time_versions(lines: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    """Each key's earliest on-time version.

    Lines go to their key's task before they are sorted by it, so no task sorts a whole input file.
    """
    first = F.min(F.struct("received_at", "quantity", "unit_price", "article",
                           "sale_datetime", "sale_date")).alias("_v")
    return lines.where(on_time(lateness_hours)).repartition(*KEYS).groupBy(*KEYS).agg(first).select(*KEYS, "_v.*")


def article_daily(lines: DataFrame, lateness_hours: float = 48.0) -> DataFrame:
    """Lines, quantity and revenue per sale day and article; a sum without values is NULL."""
    return (first_on_time_versions(lines, lateness_hours)
            .groupBy(F.to_date("sale_datetime").alias("sale_day"), "article")
            .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"),
                 F.sum(line_revenue()).cast("decimal(33,2)").alias("revenue")))


def run_stream(spark: SparkSession, source_dir: str, root: str, lateness_hours: float = 48.0,
               files_per_trigger: int | None = None) -> DataFrame:
    """Take in every upload file now under ``source_dir`` and return the daily totals.

    Checkpoint and table live under ``root``; a later run with the same
    ``root`` takes in only new files.  Each task sorts its share of them by day; the intake has a
    session of its own, in which these shares are small.
    """
    intake = spark.newSession()
    intake.conf.set("spark.sql.files.maxPartitionBytes", INTAKE_BYTES)
    reader = intake.readStream.schema(BAKERY_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source_dir).where(on_time(lateness_hours))
             .withColumn("sale_day", F.to_date("sale_datetime"))
             .writeStream.format("parquet").partitionBy("sale_day")
             .option("path", f"{root}/lines").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return article_daily(spark.read.schema(BAKERY_LINES).parquet(f"{root}/lines"), lateness_hours)
