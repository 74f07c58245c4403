import pytest
from pyspark.sql import functions as F

from tillstar.jobs import pipelines
from tillstar.plans.star_quality import CHECKS


def test_salary_pipeline_writes_every_output(spark, sf001, scratch):
    load = pipelines.salary_ingest_pipeline(spark, sf001, out=scratch,
                                            table="loadtest.public_sector_salary",
                                            require_every_page=False)
    assert load.table.count() == load.profile_after.where("column_name = '_id'").first()["count"]
    assert load.quarantine.where("reason = 'malformed_salary'").count() > 0
    assert set(r.column_name for r in load.profile_before.collect()) >= {"Salary", "Year"}


def test_salary_pipeline_stops_when_a_page_is_lost(spark, odd, scratch):
    failed = pipelines.salary_ingest_pipeline
    from tillstar.sources import api_pages
    from tillstar.sources.tables import Tables
    lost = (api_pages.page_validation(Tables(spark, odd).salary_pages)
            .where(~F.col("recovered")).count())
    if lost == 0:
        pytest.skip("every page of these tables has a good fetch")
    with pytest.raises(RuntimeError, match="without a good fetch"):
        failed(spark, odd, out=scratch, table="loadtest.t_odd")


def test_curation_splits_lines(spark, sf001, scratch):
    curated, quarantine = pipelines.till_line_curation(spark, sf001, out=scratch)
    assert curated.where(F.col("article").isNull() | F.col("quantity").isNull()).count() == 0
    assert curated.groupBy("ticket_number", "line_no").count().where("count > 1").count() == 0
    assert quarantine.count() > 0


def test_order_cleaning_and_thresholds(spark, sf001, scratch):
    clean, conflicts = pipelines.order_cleaning(spark, sf001, out=scratch)
    assert clean.groupBy("order_number").count().where("count > 1").count() == 0
    assert clean.join(conflicts, "order_number", "left_semi").count() == 0
    counts = pipelines.checked_star(spark, sf001)
    assert set(counts) == set(CHECKS)
    with pytest.raises(ValueError):
        pipelines.checked_star(spark, sf001, fail_above={"order_null_product": -1})
