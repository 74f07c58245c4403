"""End-to-end pipelines that write their side outputs (quarantine tables,
profiles, curated tables) and enforce their checks.

The registered queries return one result each; these functions run a whole
load the way an operations team schedules it.  Every output goes to a fresh
folder under ``out`` (default: a new run folder under the shared root).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.profile import describe_columns
from tillstar.operators.spreading import partitions_for
from tillstar.plans import salaries as salary_plan
from tillstar.plans import star_quality, till_lines
from tillstar.plans.salaries import INGEST_TYPES
from tillstar.sinks.tables import merge_line_uploads
from tillstar.sinks.warehouse import replace_catalog_table
from tillstar.sources import api_pages
from tillstar.sources.storage import new_run_dir
from tillstar.sources.tables import Tables

LINES_PER_TASK = 1_000_000


@dataclass
class SalaryLoad:
    table: DataFrame
    quarantine: DataFrame
    failed_fetches: DataFrame
    profile_before: DataFrame
    profile_after: DataFrame


def salary_ingest_pipeline(spark: SparkSession, tables_dir: str, out: str | None = None,
                           table: str = "star.public_sector_salary",
                           require_every_page: bool = True) -> SalaryLoad:
    """Validate fetches, flatten, profile, quarantine, clean, profile again and
    replace the warehouse table.

    Fails before touching the table when a page has no good fetch (with
    ``require_every_page``) or a kept text value is longer than declared.
    """
    out = out or new_run_dir(spark, "salary_load")
    pages = Tables(spark, tables_dir).salary_pages
    failed = failed_fetches(spark, tables_dir, f"{out}/failed_fetches", require_every_page)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    # Bodies are parsed once; every later step reads the stored records.
    records = stored(api_pages.flatten_records(pages), "records")
    before = stored(describe_columns(records.drop("resource_id", "page_offset"), exact=False), "profile_before")
    quarantine = stored(salary_plan.record_quarantine(records), "quarantine")
    typed = stored(salary_plan.salary_ingest(records), "typed")
    after = stored(describe_columns(typed, exact=True), "profile_after")
    loaded = replace_catalog_table(spark, typed, table, INGEST_TYPES, root=f"{out}/warehouse")
    return SalaryLoad(loaded, quarantine, failed, before, after)


def failed_fetches(spark: SparkSession, tables_dir: str, out: str | None = None,
                   require_every_page: bool = True) -> DataFrame:
    """Store every failed fetch in quarantine; raise if a page has no good fetch (with ``require_every_page``)."""
    out = out or new_run_dir(spark, "failed_fetches")
    api_pages.page_validation(Tables(spark, tables_dir).salary_pages).write.parquet(out)
    failed = spark.read.parquet(out)
    if require_every_page:
        missing = failed.where("NOT recovered").select("resource_id", "page_offset").distinct().limit(5).collect()
        if missing:
            raise RuntimeError(f"pages without a good fetch: {[tuple(r) for r in missing]}")
    return failed


def till_line_curation(spark: SparkSession, tables_dir: str,
                       out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Quarantine failing till lines and merge the passing ones into the curated table.

    Returns ``(curated, quarantine)`` as stored.  Replays and versions of a
    ticket line share its key, so the lines are exchanged once, by that key, for both.
    """
    out = out or new_run_dir(spark, "till_curation")
    lines = Tables(spark, tables_dir).bakery_lines
    lines = (lines.repartition(partitions_for(lines, LINES_PER_TASK), "ticket_number", "line_no")
             .persist(StorageLevel.DISK_ONLY))
    try:
        till_lines.line_checks(lines).write.parquet(f"{out}/quarantine")
        curated = merge_line_uploads(spark, till_lines.clean_lines(lines), f"{out}/curated")
    finally:
        lines.unpersist()
    return curated, spark.read.parquet(f"{out}/quarantine")


def order_cleaning(spark: SparkSession, tables_dir: str,
                   out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write conflicting orders to quarantine and the cleaned order table; returns both."""
    out = out or new_run_dir(spark, "order_cleaning")
    clean, conflicts = star_quality.order_facts_dedup(Tables(spark, tables_dir).order_facts)
    conflicts.write.parquet(f"{out}/quarantine")
    clean.write.parquet(f"{out}/order_facts")
    return spark.read.parquet(f"{out}/order_facts"), spark.read.parquet(f"{out}/quarantine")


def checked_star(spark: SparkSession, tables_dir: str, fail_above: dict[str, int] | None = None,
                 warn_above: dict[str, int] | None = None) -> dict[str, int]:
    """Run the star-schema checks and fail or warn by threshold per check."""
    t = Tables(spark, tables_dir)
    report = star_quality.star_integrity_report(t.conversion_facts, t.order_facts,
                                                t.customer_dim, t.product_dim, t.date_dim)
    return star_quality.enforce(report, fail_above, warn_above)
