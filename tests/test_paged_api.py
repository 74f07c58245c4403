import json
import os

import pytest
from pyspark.sql import functions as F

from tillstar.plans.salaries import salary_ingest
from tillstar.sources.api_pages import flatten_records
from tillstar.sources import paged_api
from tillstar.sources.paged_api import fetch_into_store, read_paged_api

FETCHER = "tillstar.sources.paged_api:directory_fetcher"

# Made-up salary records for the test, in the published record layout.
RECORDS = [
    {"_id": 1, "Sector": "S", "Last Name": "A", "First Name": "B", "Salary": "$100,000.00",
     "Benefits": "$62.50", "Employer": "E", "Job title": "J", "Year": "2020"},
    {"_id": 2, "Sector": "S", "Last Name": "C", "First Name": "D", "Salary": "$1,234,567.89",
     "Benefits": "$0.00", "Employer": "E", "Job title": "J", "Year": "2020"},
    {"_id": 3, "Sector": "S", "Last Name": "E", "First Name": "F", "Salary": "$125,000.00",
     "Benefits": "$1,000.00", "Employer": "E", "Job title": "J", "Year": "2020"},
    {"_id": 4, "Sector": "S", "Last Name": "G", "First Name": "H", "Salary": "$0.00",
     "Benefits": "$10.00", "Employer": "E", "Job title": "J", "Year": "2020"},
    {"_id": 5, "Sector": "S", "Last Name": "I", "First Name": "J", "Salary": "$110,000.00",
     "Employer": "E", "Job title": "J", "Year": "2020.0"},
]


def _record_pages(folder, page_size=2):
    os.makedirs(os.path.join(folder, "res"), exist_ok=True)
    for offset in range(0, len(RECORDS), page_size):
        body = {"help": "h", "success": True,
                "result": {"records": RECORDS[offset:offset + page_size], "offset": offset}}
        with open(os.path.join(folder, "res", f"{offset}.json"), "w") as f:
            json.dump(body, f)


def test_reads_all_pages_in_parallel(spark, scratch):
    _record_pages(scratch)
    pages = read_paged_api(spark, scratch, "res", page_size=2, fetcher=FETCHER,
                           pages_per_partition=1)
    assert pages.rdd.getNumPartitions() == 3
    assert sorted(r.page_offset for r in pages.collect()) == [0, 2, 4]
    typed = {r._id: r for r in salary_ingest(flatten_records(pages)).collect()}
    assert str(typed[1].Award_percentage) == "0.062"
    assert str(typed[2].Award_percentage) == "0.000"
    assert str(typed[3].Award_percentage) == "0.800"
    assert typed[4].Award_percentage is None and typed[5].Benefits is None
    assert typed[5].Year == 2020


def test_max_rows_limits_the_read(spark, scratch):
    _record_pages(scratch)
    pages = read_paged_api(spark, scratch, "res", page_size=2, max_rows=2, fetcher=FETCHER)
    assert [r.page_offset for r in pages.collect()] == [0]


def test_restart_fetches_only_missing_pages(spark, scratch):
    _record_pages(scratch)
    store = os.path.join(scratch, "store")
    fetch_into_store(spark, scratch, "res", store, page_size=2, max_rows=2, fetcher=FETCHER)
    full = fetch_into_store(spark, scratch, "res", store, page_size=2, fetcher=FETCHER)
    counts = {r.page_offset: r["count"] for r in full.groupBy("page_offset").count().collect()}
    assert counts == {0: 1, 2: 1, 4: 1}
    assert flatten_records(full).where(F.col("_id").isNotNull()).count() == 5


def test_start_offset_skips_earlier_rows(spark, scratch):
    _record_pages(scratch)
    pages = read_paged_api(spark, scratch, "res", page_size=2, offset=2, fetcher=FETCHER)
    assert sorted(r.page_offset for r in pages.collect()) == [2, 4]


def _reader(monkeypatch, fetch, **options):
    monkeypatch.setattr(paged_api, "_load_fetcher", lambda name: fetch)
    monkeypatch.setattr(paged_api.time, "sleep", lambda seconds: None)
    return paged_api.PagedApiReader({"url": "u", "resource_id": "r", **options})


def _rows(reader):
    return [r for part in reader.partitions() for page in reader.read(part)
            for r in json.loads(page[-1])["result"]["records"]]


def _server(rows, most, total=None):
    """A made-up API of numbered rows that never returns more than ``most`` at once."""
    def fetch(url, params, timeout):
        records = list(range(rows))[params["offset"]:params["offset"] + min(params["limit"], most)]
        return 200, json.dumps({"success": True, "result": {"records": records, "total": total}})
    return fetch


@pytest.mark.parametrize("total", [None, 10])
def test_a_server_that_caps_its_pages_loses_no_rows(monkeypatch, total):
    reader = _reader(monkeypatch, _server(10, 3, total), page_size="5", pages_per_partition="1")
    assert _rows(reader) == list(range(10))


def test_max_rows_bounds_the_last_page(monkeypatch):
    assert _rows(_reader(monkeypatch, _server(10, 9), page_size="2", max_rows="3")) == [0, 1, 2]


def test_a_bad_page_is_tried_again(monkeypatch):
    good, calls = _server(3, 9, 3), []

    def flaky(url, params, timeout):
        calls.append(params["offset"])
        return (503, "busy") if len(calls) % 2 else good(url, params, timeout)

    assert _rows(_reader(monkeypatch, flaky, page_size="2")) == [0, 1, 2]


def test_a_page_that_stays_bad_fails(monkeypatch):
    reader = _reader(monkeypatch, lambda *request: (503, "busy"), max_rows="4", retries="2")
    with pytest.raises(RuntimeError, match="stayed bad after 3 attempts"):
        _rows(reader)


def test_an_empty_page_before_the_promised_end_fails(spark, scratch):
    os.makedirs(f"{scratch}/res")
    body = {"success": True, "result": {"records": RECORDS[:2], "offset": 0, "total": 5}}
    with open(f"{scratch}/res/0.json", "w") as f:
        json.dump(body, f)
    with pytest.raises(Exception, match="more rows should follow"):
        read_paged_api(spark, scratch, "res", page_size=2, fetcher=FETCHER).collect()
