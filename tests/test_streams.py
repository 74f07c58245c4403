import os

import pyspark.sql.functions as F
import pytest

from tillstar.jobs import streams as jobs
from tillstar.plans.equivalent_sql import equivalent_sql
from tillstar.sources.tables import read_table
from tillstar.streaming import article_daily, salary_upsert

from compare import assert_same_rows, normalise


@pytest.mark.parametrize("name", ["sales_stream_article_daily", "salary_upsert"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, tables), equivalent_sql(name), tables)


def test_article_daily_stream_in_many_batches_and_restart(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "bakery_lines")
    # whole seconds of arrival never straddle two files, so batch order is arrival order
    uploads = os.path.join(scratch, "uploads")
    keyed = lines.withColumn("_day", F.to_date("received_at"))
    days = sorted(r[0] for r in keyed.select("_day").distinct().collect())
    cut = days[len(days) // 2]
    first_half = os.path.join(uploads, "a")
    keyed.where(F.col("_day") < cut).drop("_day").coalesce(1).write.parquet(first_half)
    state = os.path.join(scratch, "state")
    article_daily.run_stream(spark, uploads + "/*", state)
    second_half = os.path.join(uploads, "b")
    keyed.where(F.col("_day") >= cut).drop("_day").coalesce(1).write.parquet(second_half)
    resumed = article_daily.run_stream(spark, uploads + "/*", state)
    expected = article_daily.article_daily(lines)
    assert normalise(resumed.collect()) == normalise(expected.collect())
    again = article_daily.run_stream(spark, uploads + "/*", state)
    assert normalise(again.collect()) == normalise(expected.collect())


def test_salary_upsert_is_idempotent(spark, data_root, scratch):
    pages = read_table(spark, f"{data_root}/sf0.01", "salary_pages")
    once = salary_upsert.merge(None, salary_upsert.versioned_records(pages))
    twice = salary_upsert.merge(once, salary_upsert.versioned_records(pages))
    assert normalise(once.collect()) == normalise(twice.collect())


def test_salary_upsert_stream_resumes_without_loss(spark, data_root, scratch):
    pages = read_table(spark, f"{data_root}/sf0.01", "salary_pages")
    fetches = os.path.join(scratch, "fetches")
    cut = pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    pages.where(F.col("fetched_at") < cut).coalesce(1).write.parquet(os.path.join(fetches, "a"))
    state = os.path.join(scratch, "state")
    salary_upsert.run_stream(spark, fetches + "/*", state)
    pages.where(F.col("fetched_at") >= cut).coalesce(1).write.parquet(os.path.join(fetches, "b"))
    resumed = salary_upsert.run_stream(spark, fetches + "/*", state)
    expected = salary_upsert.merge(None, salary_upsert.versioned_records(pages)).drop("_order")
    assert normalise(resumed.collect()) == normalise(expected.collect())
