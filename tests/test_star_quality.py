import pytest

from tillstar.jobs import customers as jobs
from tillstar.plans.equivalent_sql import equivalent_sql

from compare import assert_same_rows, normalise


@pytest.mark.parametrize("name", ["star_integrity_report", "order_facts_dedup"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, tables), equivalent_sql(name), tables)


def test_refreshed_view_equals_the_full_view(spark, sf001):
    assert (normalise(jobs.customer_360_incremental(spark, sf001).collect())
            == normalise(jobs.customer_360(spark, sf001).collect()))
