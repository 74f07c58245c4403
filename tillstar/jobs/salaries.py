"""Ready-to-run salary-ingestion jobs over stored API fetches (``salary_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import pipelines
from tillstar.operators.profile import column_info, describe_columns
from tillstar.plans import salaries as plan
from tillstar.plans.person_links import link_people
from tillstar.plans.record_history import record_history
from tillstar.sources import api_pages
from tillstar.sources.storage import new_run_dir
from tillstar.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "salary_pages")


def paged_api_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_pages.page_record_counts(_pages(spark, tables_dir))


def flatten_salary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api_pages.flatten_records(_pages(spark, tables_dir))


def salary_page_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches as stored in quarantine; pages lost for good are listed, not fatal."""
    return pipelines.failed_fetches(spark, tables_dir, require_every_page=False)


def strip_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.strip_currency(flatten_salary_records(spark, tables_dir))


def cast_salary_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cast_salary_numbers(strip_currency(spark, tables_dir), strict=False)


def award_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.award_percentage(cast_salary_numbers(spark, tables_dir))


def _salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.salary_ingest(flatten_salary_records(spark, tables_dir))


def salary_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole load, quarantine and profiles included, and return the warehouse table it replaced."""
    return pipelines.salary_ingest_pipeline(spark, tables_dir, require_every_page=False).table


def salary_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.record_quarantine(flatten_salary_records(spark, tables_dir))


def salary_tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.tail_rows(flatten_salary_records(spark, tables_dir), 5)


def salary_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark type, non-NULL count and row count of each column of the typed salary table."""
    return column_info(_salaries(spark, tables_dir))


def salary_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column statistics of the typed salary table (counts, distinct values, mode, mean, deviation, quartiles)."""
    return describe_columns(_salaries(spark, tables_dir), exact=True, persist_input=True)


def salary_column_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column statistics of the typed salary table with approximate quartiles and distinct counts."""
    return describe_columns(_salaries(spark, tables_dir), exact=False, persist_input=True)


def salary_by_sector_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.salary_by_sector_year(_salaries(spark, tables_dir), persist_input=True)


def top_earners_per_employer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.top_earners_per_employer(_salaries(spark, tables_dir))


def salary_quantiles_by_sector_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.salary_quantiles_by_sector_approx(_salaries(spark, tables_dir))


def salary_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.salary_year_over_year(_salaries(spark, tables_dir))


def salary_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each disclosed salary record, with the times it was seen."""
    return record_history(spark, _pages(spark, tables_dir), new_run_dir(spark, "salary_history"))


def salary_person_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salary record with the person it belongs to across disclosure years."""
    return link_people(_salaries(spark, tables_dir))


def employer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.employer_name_variants(_salaries(spark, tables_dir))


def salary_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.salary_outliers(_salaries(spark, tables_dir))


def replace_salary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace ``star.public_sector_salary`` with the typed salary rows and read it back."""
    from tillstar.sinks.warehouse import replace_catalog_table

    return replace_catalog_table(spark, _salaries(spark, tables_dir),
                                 "star.public_sector_salary", plan.INGEST_TYPES)
