"""Every version of a published record, rebuilt from repeated fetches.

What each fetch showed is stored, one row per record and fetch time.  A fetch
that arrives late can therefore still split a version that seemed unbroken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.sources.api_pages import RECORD_COLUMNS, explode_records, with_checks

RECORD = ["resource_id", "_id"]
TEXTS = RECORD_COLUMNS[1:]


def observations(pages: DataFrame) -> DataFrame:
    """The records of every good fetch; ``seen`` holds the texts and where they stood."""
    good = with_checks(pages).where("reason IS NULL")
    records = explode_records(good, ["resource_id", "fetched_at", "page_id"]).where("_id IS NOT NULL")
    return records.select(*RECORD, "fetched_at", F.struct("page_id", "position", F.struct(*TEXTS).alias("texts")).alias("seen"))


def last_observations(found: DataFrame) -> DataFrame:
    """One observation per record and fetch time: the last by page, then position."""
    return found.groupBy(*RECORD, "fetched_at").agg(F.max("seen").alias("seen"))


def versions(observed: DataFrame) -> DataFrame:
    """Runs of observations with the same texts, numbered from 1 per record."""
    in_time = Window.partitionBy(*RECORD).orderBy("fetched_at")
    texts = F.col("seen.texts")
    marked = observed.select(*RECORD, "fetched_at", texts.alias("texts"),
                             (~texts.eqNullSafe(F.lag(texts).over(in_time))).cast("int").alias("changed"))
    runs = (marked.withColumn("version", F.sum("changed").over(in_time).cast("int"))
            .groupBy(*RECORD, "version")
            .agg(F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("last_seen"),
                 F.first("texts").alias("texts")))
    following = F.lead("valid_from").over(Window.partitionBy(*RECORD).orderBy("version"))
    return runs.select(*RECORD, "version", "valid_from", "last_seen", following.alias("valid_to"), "texts.*")


def record_history(spark: SparkSession, pages: DataFrame, folder: str, earlier: str | None = None) -> DataFrame:
    """Store the history of all records in ``pages`` in ``folder``, continuing the one in ``earlier``.

    Loading the same fetches again, or in another order or split, gives the same versions.
    """
    found = observations(pages)
    if earlier:
        found = found.unionByName(spark.read.parquet(f"{earlier}/observations"))
    last_observations(found).write.parquet(f"{folder}/observations")
    versions(spark.read.parquet(f"{folder}/observations")).write.parquet(f"{folder}/versions")
    return spark.read.parquet(f"{folder}/versions")
