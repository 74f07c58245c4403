"""Ready-to-run streaming jobs over stored uploads and fetches.

Each run streams the table file as its source (``availableNow``: process what
is there, then stop) into a fresh state folder under the shared root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.storage import new_run_dir
from tillstar.sources.tables import table_path
from tillstar.streaming import article_daily, salary_upsert as upsert


def _as_stream_source(tables_dir: str, name: str) -> str:
    # A file source watches a folder or glob; this glob matches just the table's file.
    path = table_path(tables_dir, name)
    return path[:-1] + "[" + path[-1] + "]"


def sales_stream_article_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the till uploads into daily quantity and revenue per article, dropping lines over 48 hours late."""
    return article_daily.run_stream(spark, _as_stream_source(tables_dir, "bakery_lines"),
                                    new_run_dir(spark, "article_daily"))


def salary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every stored fetch into a salary table keyed by record id, newest fetch winning."""
    return upsert.run_stream(spark, _as_stream_source(tables_dir, "salary_pages"),
                             new_run_dir(spark, "salary_upsert"))
