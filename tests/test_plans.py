"""Physical plan checks: filters reach the scan, no nested-loop or cartesian
joins, and no Python evaluation in the hot path."""

import contextlib
import io

import pytest

from tillstar.jobs import bakery, customers, salaries, tills

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    bakery.article_price_range, bakery.nth_best_seller, bakery.monthly_top_articles,
    bakery.large_tickets, bakery.daily_average_revenue, bakery.best_weekday_per_week,
    bakery.article_peak_times, bakery.monthly_lowest_articles, bakery.article_revenue_share,
    bakery.monthly_order_rate, customers.customer_360, customers.star_integrity_report,
    salaries.salary_ingest, salaries.salary_by_sector_year, tills.ticket_totals,
    tills.sales_line_quarantine, tills.late_line_report])
def test_no_nested_loops_or_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in text, op


@pytest.mark.parametrize("job", [bakery.monthly_top_articles, bakery.large_tickets,
                                 bakery.daily_average_revenue, bakery.monthly_order_rate])
def test_calendar_filter_reaches_the_scan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and any("GreaterThanOrEqual(sale_datetime" in p and "LessThan(sale_datetime" in p
                          for p in pushed)


def test_report_scans_only_needed_columns(spark, sf001):
    text = plan_text(bakery.large_tickets(spark, sf001))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "unit_price" not in schema and "received_at" not in schema


def test_weekly_view_expands_week_ranges_without_theta_join(spark, sf001):
    text = plan_text(customers.customer_360(spark, sf001))
    assert "Generate" in text
    assert "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("job", [bakery.nth_best_seller, bakery.monthly_top_articles,
                                 bakery.best_weekday_per_week, bakery.article_peak_times,
                                 bakery.monthly_lowest_articles,
                                 salaries.top_earners_per_employer])
def test_rank_filters_limit_each_group_before_the_shuffle(spark, sf001, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, sf001).explain()
    assert buf.getvalue().count("WindowGroupLimit") == 2
