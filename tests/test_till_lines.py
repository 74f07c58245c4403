import pytest

from tillstar.jobs import tills as jobs
from tillstar.plans.equivalent_sql import equivalent_sql

from compare import assert_same_rows

WITH_SQL = ["ticket_totals", "article_month_summary", "weekday_hour_revenue",
            "article_name_variants", "article_price_history", "late_line_report",
            "sales_line_quarantine", "sales_column_info", "heavy_hitter_articles_approx",
            "article_pair_cooccurrence", "sales_lines_upsert"]


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_till_query_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, equivalent_sql(name), tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ticket_value_bands_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.ticket_value_bands(spark, tables), equivalent_sql("ticket_value_bands"),
                     tables)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_change_effect_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(jobs.article_price_change_effect(spark, tables),
                     equivalent_sql("article_price_change_effect"), tables)
