import json
import os
import time

from tillstar.sources.page_fetch import fetch_pages, over_http

GOOD = json.dumps({"success": True, "result": {"records": []}})


def test_bad_pages_are_asked_again_and_good_ones_never(spark, scratch):
    def flaky(url, params, timeout):
        if params["offset"] == 10:
            raise OSError("made up for the test: no connection")
        return 200, GOOD

    pages = spark.createDataFrame([("r", 0, 10), ("r", 10, 10)], "resource_id string, page_offset long, page_limit int")
    stored = fetch_pages(pages, over_http("api", fetcher=flaky), f"{scratch}/store", attempts=2)
    assert sorted((r.page_offset, r.attempt, r.http_status) for r in stored.collect()) == [
        (0, 1, 200), (10, 1, 0), (10, 2, 0)]

    resumed = fetch_pages(pages, over_http("api", fetcher=lambda *_: (200, GOOD)), f"{scratch}/store", attempts=5)
    assert sorted((r.page_offset, r.attempt, r.http_status) for r in resumed.collect()) == [
        (0, 1, 200), (10, 1, 0), (10, 2, 0), (10, 3, 200)]


def test_an_impatient_server_gets_its_pauses_and_gives_every_page(spark, scratch):
    def strict(url, params, timeout):
        """Made up for the test: notes each request, and refuses every page once, asking for a pause."""
        seen = f"{scratch}/{params['resource_id']}-{params['offset']}"
        with open(f"{scratch}/log-{os.getpid()}", "a") as log:
            log.write(f"{time.time()} {os.path.exists(seen)}\n")
        if os.path.exists(seen):
            return 200, GOOD
        open(seen, "w").close()
        return 429, "slow down", 0.3

    pages = spark.createDataFrame([(r, k, 10) for r in "ab" for k in range(0, 100, 10)],
                                  "resource_id string, page_offset long, page_limit int")
    stored = fetch_pages(pages, over_http("api", fetcher=strict, per_second=40, tasks=2), f"{scratch}/store").collect()
    assert sorted(r.http_status for r in stored) == [200] * 20 + [429] * 20
    assert len({r.page_id for r in stored}) == 40
    logs = [[line.split() for line in open(f"{scratch}/{name}")] for name in os.listdir(scratch) if name.startswith("log-")]
    for log in logs:
        for (before, good), (after, _) in zip(log, log[1:]):
            assert float(after) - float(before) >= (0.05 if good == "True" else 0.3) - 0.01
