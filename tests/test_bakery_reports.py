import pytest

from tillstar.jobs import bakery as jobs
from tillstar.plans import bakery
from tillstar.plans.equivalent_sql import equivalent_sql
from tillstar.sources.tables import read_table

from compare import assert_same_rows, normalise

REPORTS = ["article_price_range", "nth_best_seller", "monthly_top_articles", "large_tickets",
           "daily_average_revenue", "best_weekday_per_week", "article_peak_times",
           "monthly_lowest_articles", "article_revenue_share"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, equivalent_sql(name), tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_agree_on_lines_and_their_daily_roll_up(spark, data_root, folder):
    lines = read_table(spark, f"{data_root}/{folder}", "bakery_lines")
    days = bakery.article_days(lines).cache()
    for name in jobs.BY_DAY:
        report = getattr(bakery, name)
        assert report(days).dtypes == report(lines).dtypes, name
        assert normalise(report(days).collect()) == normalise(report(lines).collect()), name
    days.unpersist()
