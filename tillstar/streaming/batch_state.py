"""Exactly-once state for ``foreachBatch`` jobs.

Structured Streaming replays a micro-batch with the same ``batch_id`` after a
failure.  Every output of batch ``n`` is therefore written to folders named
after ``n`` with overwrite, and state is a chain of snapshots: batch ``n``
reads the snapshot of the last completed batch before it and writes its own.
A replay recomputes the same snapshot and overwrites it, so nothing is
counted twice and nothing is lost.  The progress log (one tiny row per
batch) records which snapshot is current and the stream's high-water mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.storage import path_exists

PROGRESS_SCHEMA = "batch_id bigint, high_water timestamp_ntz"


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def _progress(self) -> DataFrame | None:
        if not path_exists(self.spark, f"{self.root}/progress"):
            return None
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.root}/progress").drop("b")

    def previous(self, batch_id: int):
        """(batch_id, high_water) of the last completed batch before ``batch_id``, or None."""
        progress = self._progress()
        if progress is None:
            return None
        rows = (progress.where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).collect())
        return rows[0] if rows else None

    def read(self, name: str, batch_id: int, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name, batch_id))

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def complete(self, batch_id: int, high_water) -> None:
        """Mark ``batch_id`` done; written last, after all of the batch's outputs."""
        row = self.spark.createDataFrame([(batch_id, high_water)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/progress/b={batch_id}")

    def all_of(self, name: str, schema: str) -> DataFrame:
        """Every batch's output of ``name``; a replayed batch overwrote its own folder."""
        return (self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
                .drop("batch_id"))
