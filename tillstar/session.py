"""Session settings the jobs are tuned for.

Transformations never depend on session settings; this module only offers a
convenient builder for local runs and tests.  On a cluster, pass the settings
through ``spark-submit`` instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive query execution re-plans joins
# and coalesces or splits shuffle partitions at runtime (skewed keys included).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "tillstar", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
