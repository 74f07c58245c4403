"""Ready-to-run customer-lifecycle jobs reading the star schema from a folder.

The cut-off date is fixed at 2022-06-30 so results do not depend on the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import conversions as derived
from tillstar.plans import customers as plan
from tillstar.plans import star_quality
from tillstar.plans.training_snapshots import training_snapshots
from tillstar.sources.storage import new_run_dir, store_and_read
from tillstar.sources.tables import Tables

AS_OF = dt.date(2022, 6, 30)


def _chain(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t, t.conversion_facts, t.order_facts, t.customer_dim, t.product_dim, t.date_dim


def conversion_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.conversion_sequence(t.conversion_facts, t.customer_dim, t.date_dim)


def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.order_details(t.order_facts, t.customer_dim, t.product_dim, t.date_dim)


def conversion_first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.conversion_first_orders(conversion_sequence(spark, tables_dir),
                                        order_details(spark, tables_dir))


def weekly_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.weekly_customer_orders(t.order_facts, t.customer_dim, t.date_dim)


def elapsed_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.elapsed_weeks(Tables(spark, tables_dir).date_dim, AS_OF)


def conversion_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.conversion_weeks(conversion_first_orders(spark, tables_dir),
                                 Tables(spark, tables_dir).date_dim, AS_OF)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, conv, orders, cust, prod, dates = _chain(spark, tables_dir)
    return plan.customer_360(conv, orders, cust, prod, dates, AS_OF)


def _periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, conv, orders, cust, prod, dates = _chain(spark, tables_dir)
    return plan.conversion_periods(conv, orders, cust, prod, dates, AS_OF)


def cohort_weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.cohort_weekly_retention(customer_360(spark, tables_dir))


def conversion_channel_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.conversion_channel_retention(customer_360(spark, tables_dir))


def conversion_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.conversion_channel_revenue(_periods(spark, tables_dir))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.customer_lifetime_summary(_periods(spark, tables_dir))


def weekly_active_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan.weekly_active_customers_approx(t.order_facts, t.customer_dim, t.date_dim)


def customer_360_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a stored view at two rising cut-offs, 2022-06-14 and 2022-06-30: the
    first run builds the view, the second appends the new weeks."""
    from tillstar.plans import customer_refresh
    from tillstar.sources.storage import new_run_dir

    _, conv, orders, cust, prod, dates = _chain(spark, tables_dir)
    root = new_run_dir(spark, "customer_360")
    for as_of in (dt.date(2022, 6, 14), AS_OF):
        customer_refresh.refresh(spark, root, conv, orders, cust, prod, dates, as_of)
    return customer_refresh.stored_view(spark, root)


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of every check on the star schema, with a warning for each check that finds any."""
    _, conv, orders, cust, prod, dates = _chain(spark, tables_dir)
    report = store_and_read(star_quality.star_integrity_report(conv, orders, cust, prod, dates), "star_checks")
    star_quality.enforce(report, warn_above=dict.fromkeys(star_quality.CHECKS, 0))
    return report


def customer_training_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each customer at every month end, and what they paid in the 91 days after."""
    t = Tables(spark, tables_dir)
    return training_snapshots(t.conversion_facts, t.order_facts, t.customer_dim, AS_OF)


def order_facts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order table with one row per order number; conflicting copies are stored in quarantine."""
    from tillstar.jobs.pipelines import order_cleaning

    clean, _ = order_cleaning(spark, tables_dir)
    return clean


def conversions_from_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive conversions from the orders and store them as a fact table for the customer 360 view."""
    t = Tables(spark, tables_dir)
    found = store_and_read(derived.conversions_from_orders(t.order_facts, t.customer_dim), "derived_conversions")
    derived.as_conversion_facts(found).write.parquet(new_run_dir(spark, "conversion_facts"))
    return found.drop("fk_customer", "fk_conversion_date")


def reactivation_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of conversions followed by another within so many weeks, per channel."""
    return derived.reactivation_timing(conversion_sequence(spark, tables_dir), AS_OF)
