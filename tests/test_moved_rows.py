"""What large tables make the jobs move and hold: plans and results on small made-up rows."""

import datetime as dt
from decimal import Decimal

from compare import exchanges
from tillstar.jobs import pipelines
from tillstar.plans import  training_snapshots
from tillstar.sources import tables as t
from tillstar.streaming import article_daily

DAY = dt.date(2022, 5, 2)


def made_up_star(spark):
    """Two customers with a conversion and an order each."""
    rows = {
        t.CONVERSION_FACTS: [(n, n, DAY, 1, "activation", "web", n) for n in (1, 2)],
        t.ORDER_FACTS: [(n, n, 1, DAY, 1, Decimal(9), Decimal(1), Decimal(8)) for n in (1, 2)],
        t.CUSTOMER_DIM: [(n, n, "Ada", "Example") for n in (1, 2)],
        t.PRODUCT_DIM: [(1, "Bread")],
        t.DATE_DIM: [(k + 1, DAY + dt.timedelta(k), f"2022-W{18 + k // 7}") for k in range(28)]}
    return [spark.createDataFrame(data, schema) for schema, data in rows.items()]


def test_snapshot_tasks_follow_the_orders(spark, monkeypatch):
    conversions, orders, customers, _, _ = made_up_star(spark)
    many = orders.crossJoin(spark.range(50)).drop("id")
    monkeypatch.setattr(training_snapshots, "ORDERS_PER_TASK", 4)
    found = training_snapshots.training_snapshots(conversions, many, customers, dt.date(2022, 6, 30))
    assert any("hashpartitioning(customer_id" in by and ", 25)" in by for _, by in exchanges(found))


def test_till_lines_are_exchanged_once_for_both_tables(spark, data_root, scratch, monkeypatch):
    seen, checks = [], pipelines.till_lines.line_checks
    monkeypatch.setattr(pipelines.till_lines, "line_checks", lambda lines: seen.append((lines, lines.storageLevel)) or checks(lines))
    pipelines.till_line_curation(spark, f"{data_root}/sf0.001", scratch)
    (lines, level), = seen
    assert level.useDisk and not lines.storageLevel.useDisk


def test_streamed_lines_are_sorted_after_their_exchange(spark):
    lines = spark.createDataFrame([], t.BAKERY_LINES)
    assert any({"received_at", "article"} <= set(columns) for columns, _ in exchanges(article_daily.first_on_time_versions(lines)))
