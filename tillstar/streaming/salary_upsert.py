"""Streaming merge of API fetches into a salary table keyed by record id.

Fetches are read as a stream in arrival order.  Every record of a good fetch
is cleaned exactly as in the batch ingestion and merged by ``_id``; the last
merged version wins, ordered by (fetched_at, page_id, position in records).

The merge is ``max(struct(order key, row))`` per ``_id`` over the previous
snapshot and the new records: associative, commutative and idempotent, so
replaying a micro-batch, merging the same fetches twice or in any grouping
leaves the table unchanged.  Snapshots are keyed by batch id
(:class:`~tillstar.streaming.batch_state.BatchState`), so a restart continues
from the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.salaries import INGEST_COLUMNS, clean_records
from tillstar.sources.api_pages import explode_records, with_checks
from tillstar.sources.tables import SALARY_PAGES
from tillstar.streaming.batch_state import BatchState

SNAPSHOT_SCHEMA = ("_id int, _order struct<fetched_at: timestamp_ntz, page_id: bigint, "
                   "position: int>, Sector string, Last_Name string, First_Name string, "
                   "Salary decimal(20,2), Benefits decimal(20,2), Employer string, "
                   "Job_title string, Year int, Award_percentage decimal(10,3)")


def versioned_records(fetches: DataFrame) -> DataFrame:
    """Cleaned records of every good fetch, each with its merge order key ``_order``."""
    good = with_checks(fetches).where(F.col("reason").isNull())
    records = explode_records(good, ["page_id", "fetched_at"])
    order = F.struct("fetched_at", "page_id", F.col("position").cast("int").alias("position"))
    return clean_records(records.withColumn("_order", order), keep=("_order",))


def merge(existing: DataFrame | None, records: DataFrame) -> DataFrame:
    """Keep the greatest version of every ``_id``."""
    rows = records.select("_id", "_order", *INGEST_COLUMNS[1:])
    if existing is not None:
        rows = existing.select("_id", "_order", *INGEST_COLUMNS[1:]).unionByName(rows)
    latest = F.max(F.struct("_order", *INGEST_COLUMNS[1:])).alias("_v")
    return (rows.groupBy("_id").agg(latest)
            .select("_id", "_v._order", *[F.col(f"_v.{c}").alias(c) for c in INGEST_COLUMNS[1:]]))


class SalaryUpsertJob:
    def __init__(self, spark: SparkSession, root: str):
        self.state = BatchState(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.state.previous(batch_id)
        existing = self.state.read("table", prev.batch_id, SNAPSHOT_SCHEMA) if prev else None
        self.state.write(merge(existing, versioned_records(batch)), "table", batch_id)
        self.state.complete(batch_id, None)

    def table(self) -> DataFrame:
        prev = self.state.previous(1 << 62)
        if prev is None:
            raise ValueError("no batch has been merged yet")
        return self.state.read("table", prev.batch_id, SNAPSHOT_SCHEMA).select(*INGEST_COLUMNS)


def run_stream(spark: SparkSession, source_dir: str, root: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Merge every fetch file under ``source_dir`` and return the salary table."""
    job = SalaryUpsertJob(spark, root)
    reader = spark.readStream.schema(SALARY_PAGES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(job.process)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return job.table()
