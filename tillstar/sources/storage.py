"""Where jobs keep the tables and state they write.

Jobs that store results (curated tables, report tables, streaming state,
fitted models) write under the cluster's shared checkpoint folder, read from
the session (``spark.checkpoint.dir`` or the SparkContext checkpoint dir).  A
machine-local folder is only created for local sessions that have none set,
such as tests; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tillstar-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_root(spark)}/tillstar/{job}/{uuid.uuid4().hex}"


def store_and_read(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Cuts the lineage in one pass (an eager checkpoint would compute ``df`` twice:
    once to count it, once to save it), survives lost executors, and fixes the
    values of anything computed from sampling or partition ids.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names; other errors are raised."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
