"""Ready-to-run till-line jobs: summaries, data quality, curation, sketches and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import baskets
from tillstar.operators.profile import column_info, describe_columns
from tillstar.plans import till_lines as plan
from tillstar.plans.restatements import restatements
from tillstar.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bakery_lines")


def ticket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.ticket_totals(_lines(spark, tables_dir))


def ticket_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.ticket_value_bands(_lines(spark, tables_dir))


def article_price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.article_price_change_effect(_lines(spark, tables_dir))


def article_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.article_month_summary(_lines(spark, tables_dir))


def weekday_hour_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.weekday_hour_revenue(_lines(spark, tables_dir))


def article_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.article_name_variants(_lines(spark, tables_dir))


def article_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.article_price_history(_lines(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.late_line_report(_lines(spark, tables_dir))


def sales_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed check, as stored in quarantine; the passing lines go on to the curated table."""
    from tillstar.jobs.pipelines import till_line_curation

    _, quarantine = till_line_curation(spark, tables_dir)
    return quarantine


def sales_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, Spark type, non-NULL count and row count of every column of the ticket-line table."""
    return column_info(_lines(spark, tables_dir))


def sales_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column statistics of the ticket-line table (counts, distinct values, mode, mean, deviation, quartiles)."""
    return describe_columns(_lines(spark, tables_dir), exact=True)


def distinct_tickets_per_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.distinct_tickets_per_month_approx(_lines(spark, tables_dir))


def ticket_size_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.ticket_size_quantiles_approx(_lines(spark, tables_dir))


def heavy_hitter_articles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.heavy_hitter_articles(_lines(spark, tables_dir))


def frequent_article_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_article_sets(_lines(spark, tables_dir), 0.01)


def article_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.article_pair_cooccurrence(_lines(spark, tables_dir), 0.002)


def sales_lines_upsert(spark: SparkSession, tables_dir: str, earlier: str | None = None) -> DataFrame:
    """Merge the uploaded till lines into a curated table of latest line versions, partitioned by sale month.

    ``earlier`` is the folder of the curated table so far; without it a new table begins.
    """
    from tillstar.sinks.tables import merge_line_uploads
    from tillstar.sources.storage import new_run_dir

    return merge_line_uploads(spark, _lines(spark, tables_dir),
                              new_run_dir(spark, "curated_lines"), spark.read.parquet(earlier) if earlier else None)


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each article's revenue changed from 2021 to 2022: volume, price or assortment."""
    return plan.revenue_change_drivers(_lines(spark, tables_dir), 2021, 2022)


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed at later month ends, as late lines and corrections arrived."""
    return restatements(_lines(spark, tables_dir))


def sales_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the uploaded till lines into a new sales star and read its sales back."""
    from tillstar.plans.sales_star import load_star
    from tillstar.sources.storage import new_run_dir

    return load_star(spark, _lines(spark, tables_dir), new_run_dir(spark, "sales_star"))


def upload_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each month's uploads and of everything uploaded so far, from one stored summary per month."""
    from tillstar.sources.storage import new_run_dir

    return plan.upload_profile_history(spark, _lines(spark, tables_dir), new_run_dir(spark, "upload_summaries"))
