"""From raw documents to a sharded training corpus: five stages, each stored before the next reads it.

A stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import decontamination, kd_shards, near_duplicates, quality_votes, source_mix
from tillstar.sources.storage import store_and_read

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_BYTES = 64 << 20


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of sufficient quality.  Rows are judged one by one, whatever their id."""
    measured = store_and_read(quality_votes.measure(docs, into="__quality"), "pipeline-quality")
    return quality_votes.judge(measured, into="__quality").filter("__quality.kept").drop("__quality")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles.

    Rows that repeat a ``doc_id`` are one document; rows without one stay.
    """
    surplus = store_and_read(near_duplicates.near_duplicates(docs, shingle_words=5, percent=80)
                             .filter("NOT kept").select("doc_id").distinct(), "pipeline-copies")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mix_sources(docs, source_mix.cycling_weights(docs.select("source").distinct(), SOURCE_WEIGHTS))


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return kd_shards.shard_documents(docs, [kd_shards.scaled(F.col("n_chars")), kd_shards.named(F.col("lang"))],
                                     SHARD_BYTES)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store_and_read(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
