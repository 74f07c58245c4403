import json
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from tillstar.jobs import customers, salaries, tills
from tillstar.plans.equivalent_sql import equivalent_sql
from tillstar.plans.record_history import record_history
from tillstar.sources.api_pages import RECORD_KEYS
from tillstar.sources.tables import read_table

from compare import assert_same_rows, normalise

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_restatements_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(tills.revenue_restatements(spark, tables), equivalent_sql("revenue_restatements"), tables)


@FOLDERS
def test_training_snapshots_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same_rows(customers.customer_training_snapshots(spark, tables),
                     equivalent_sql("customer_training_snapshots"), tables)


def records_of(status, body):
    try:
        answer = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return []
    good = status == 200 and isinstance(answer, dict) and answer.get("success") is True
    found = (answer.get("result") or {}).get("records") if good else None
    return found if isinstance(found, list) else []


@FOLDERS
def test_history_keeps_every_version(spark, data_root, folder):
    fetches = duckdb.sql("SELECT resource_id, fetched_at, page_id, http_status, body FROM "
                         f"read_parquet('{data_root}/{folder}/salary_pages.parquet') ORDER BY fetched_at, page_id").fetchall()
    seen = {}
    for resource, at, _, status, body in fetches:
        for record in records_of(status, body):
            if record.get("_id") is not None and record["_id"].lstrip("-").isdigit():
                texts = tuple(record.get(key) for key in RECORD_KEYS[1:])
                seen.setdefault((resource, int(record["_id"])), {})[at] = texts
    expected = []
    for key, texts in seen.items():
        runs = [[at for at, _ in run] for _, run in groupby(sorted(texts.items(), key=lambda x: x[0]), lambda x: x[1])]
        for i, run in enumerate(runs):
            following = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.append((*key, i + 1, run[0], run[-1], following, *texts[run[0]]))
    assert normalise(salaries.salary_record_history(spark, f"{data_root}/{folder}").collect()) == normalise(expected)


def test_history_does_not_depend_on_the_order_of_loads(spark, sf001, scratch):
    pages = read_table(spark, sf001, "salary_pages")
    part = F.col("page_id") % 2 == 0
    record_history(spark, pages.filter(part), f"{scratch}/a")
    split = record_history(spark, pages.filter(~part), f"{scratch}/b", earlier=f"{scratch}/a")
    whole = record_history(spark, pages, f"{scratch}/c")
    assert normalise(split.collect()) == normalise(whole.collect())
