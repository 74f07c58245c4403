"""Integrity checks and cleaning of the customer star schema.

Violations here silently change the weekly customer view: an unknown key
drops rows from inner joins, a repeated order number multiplies rows and
totals, a NULL week hides orders.  The report counts each problem so a load
can fail or warn before the view is built.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.customers import conversion_sequence

CHECKS = ["duplicate_order_number", "order_unknown_customer", "order_unknown_date",
          "order_null_product", "order_unknown_product", "order_paid_mismatch",
          "conversion_unknown_customer", "conversion_unknown_date", "conversion_unknown_order",
          "conversion_foreign_order", "conversion_same_week", "date_missing_week",
          "customer_multiple_versions"]


def _rows(df: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (check_name, violations)."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations"))
        for n in names])))


def star_integrity_report(conversions: DataFrame, orders: DataFrame, customers: DataFrame,
                          products: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per check with its number of violations (0 when clean).

    Order checks are one pass over the orders with left joins to the
    dimensions; conversion checks one pass over the conversions.  Key
    lookups use ``left`` joins with a marker column, so each fact row is read
    once whatever fails.
    """
    cust_keys = customers.select(F.col("sk_customer").alias("_ck"),
                                 F.col("customer_id").alias("_cid"))
    date_keys = dates.select(F.col("sk_date").alias("_dk"))
    prod_keys = products.select(F.col("sk_product").alias("_pk"))

    o = (orders.join(cust_keys, orders.fk_customer == F.col("_ck"), "left")
         .join(date_keys, orders.fk_order_date == F.col("_dk"), "left")
         .join(prod_keys, orders.fk_product == F.col("_pk"), "left"))
    order_counts = o.agg(
        F.count_if(F.col("_ck").isNull()).alias("order_unknown_customer"),
        F.count_if(F.col("_dk").isNull()).alias("order_unknown_date"),
        F.count_if(F.col("fk_product").isNull()).alias("order_null_product"),
        F.count_if(F.col("fk_product").isNotNull() & F.col("_pk").isNull())
        .alias("order_unknown_product"),
        F.count_if(F.col("price_paid").isNotNull()
                   & (F.col("price_paid") != F.col("unit_price") - F.col("discount")))
        .alias("order_paid_mismatch"))

    dup = (orders.groupBy("order_number").agg(F.count("*").alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("duplicate_order_number")))

    # Customers of the orders each order number names (unresolved keys stay NULL).
    order_owner = (orders.select("order_number", "fk_customer")
                   .join(cust_keys, F.col("fk_customer") == F.col("_ck"), "left")
                   .select(F.col("order_number").alias("_on"), F.col("_cid").alias("_ocid")))
    c = (conversions.join(cust_keys, conversions.fk_customer == F.col("_ck"), "left")
         .join(date_keys, conversions.fk_conversion_date == F.col("_dk"), "left"))
    per_conversion = (c.join(order_owner, c.order_number == F.col("_on"), "left")
                      .groupBy("conversion_id")
                      .agg(F.first("_ck", ignorenulls=True).alias("_ck"),
                           F.first("_dk", ignorenulls=True).alias("_dk"),
                           F.max(F.col("order_number").isNotNull().cast("int")).alias("_has_no"),
                           F.max(F.col("_on").isNotNull().cast("int")).alias("_matched"),
                           F.max((F.col("_ocid") == F.col("_cid")).cast("int")).alias("_own")))
    conv_counts = per_conversion.agg(
        F.count_if(F.col("_ck").isNull()).alias("conversion_unknown_customer"),
        F.count_if(F.col("_dk").isNull()).alias("conversion_unknown_date"),
        F.count_if((F.col("_has_no") == 1) & (F.col("_matched") == 0))
        .alias("conversion_unknown_order"),
        F.count_if((F.col("_matched") == 1) & ~F.coalesce(F.col("_own") == 1, F.lit(False)))
        .alias("conversion_foreign_order"))

    same_week = (conversion_sequence(conversions, customers, dates)
                 .agg(F.count_if(F.col("next_conversion_week") == F.col("conversion_week"))
                      .alias("conversion_same_week")))
    missing_week = dates.agg(F.count_if(F.col("year_week").isNull()).alias("date_missing_week"))
    versions = (customers.groupBy("customer_id").agg(F.count("*").alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("customer_multiple_versions")))

    parts = [_rows(dup, ["duplicate_order_number"]),
             _rows(order_counts, CHECKS[1:6]),
             _rows(conv_counts, CHECKS[6:10]),
             _rows(same_week, ["conversion_same_week"]),
             _rows(missing_week, ["date_missing_week"]),
             _rows(versions, ["customer_multiple_versions"])]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def enforce(report: DataFrame, fail_above: dict[str, int] | None = None,
            warn_above: dict[str, int] | None = None) -> dict[str, int]:
    """Fail when a check exceeds its ``fail_above`` bound, warn above ``warn_above``.

    The report has one row per check (thirteen rows), so collecting it is bounded.
    """
    counts = {r.check_name: r.violations for r in report.collect()}
    for name, bound in (warn_above or {}).items():
        if counts.get(name, 0) > bound:
            warnings.warn(f"{name}: {counts[name]} violations (warn above {bound})")
    failed = {n: counts.get(n, 0) for n, b in (fail_above or {}).items() if counts.get(n, 0) > b}
    if failed:
        raise ValueError(f"star schema checks failed: {failed}")
    return counts


def order_facts_dedup(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into clean rows (one per order number) and quarantined conflicts.

    Identical copies collapse to one; an order number whose distinct rows
    still differ is a conflict and none of its rows is kept.  Returns
    ``(clean, conflicts)`` where conflicts holds every input row of the
    conflicting order numbers.  One aggregation keyed by order number.
    """
    columns = orders.columns
    versions = (orders.groupBy("order_number")
                .agg(F.count_distinct(F.struct(*columns)).alias("_versions"),
                     F.max(F.struct(*columns)).alias("_row")))
    clean = versions.where(F.col("_versions") == 1).select("_row.*")
    conflicting = versions.where(F.col("_versions") > 1).select("order_number")
    conflicts = orders.join(conflicting, "order_number", "left_semi")
    return clean.select(*columns), conflicts
