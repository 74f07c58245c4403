"""Writers for curated and report tables.

Every write goes to a new folder; a table becomes visible by pointing its
name at the finished folder (a catalog metadata change), so a failed write
never leaves a half-written table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.till_lines import LINE_COLUMNS, latest_line_versions


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def merge_line_uploads(spark: SparkSession, uploads: DataFrame, target_path: str,
                       previous: DataFrame | None = None) -> DataFrame:
    """Merge uploaded till lines into a curated table of latest line versions.

    The new version of the table is written to ``target_path`` partitioned by
    sale month and read back.  Because the merge keeps the greatest version of
    each (ticket_number, line_no), merging the same uploads again, or in any
    split and order, yields the same table.
    """
    combined = uploads.select(*LINE_COLUMNS)
    if previous is not None:
        combined = previous.select(*LINE_COLUMNS).unionByName(combined)
    merged = latest_line_versions(combined).withColumn(
        "sale_month", F.date_format("sale_datetime", "yyyy-MM"))
    write_parquet(merged, target_path, ["sale_month"])
    return spark.read.parquet(target_path).select(*LINE_COLUMNS)
