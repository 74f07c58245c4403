"""A Spark data source that fetches every page of a paged JSON API in parallel.

``spark.read.format("paged_json_api")`` returns one row per fetched page in
the stored-fetch layout (``page_id, resource_id, page_offset, page_limit,
fetched_at, http_status, body``), so the raw bodies can be stored before any
parsing and the rest of the ingestion reads them like recorded fetches.

Planning (on the driver) finds where the data ends: from ``max_rows`` if
given, else from ``result.total`` in the first page, else by probing offsets
(doubling, then bisecting) until a page comes back empty.  Row ranges are then
split among partitions.  A task asks for the next page at the row after the
last one received, so a server that returns fewer records than requested loses
none.  Each page is retried with backoff; a page that stays bad fails its task,
so Spark retries it and fails the job if it never succeeds.

Options: ``url`` (endpoint), ``resource_id``, ``page_size`` (default 2000),
``offset`` (first row to read, default 0), ``max_rows``, ``ranges`` (row ranges to
read, such as ``0-2000,6000-``), ``pages_per_partition`` (default 4), ``retries``
(default 4), ``timeout`` seconds (default 30),
``fetcher`` (``module:function`` taking ``(url, params, timeout)`` and
returning ``(status, text)``; default: HTTP GET).
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from hashlib import blake2b
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillstar.sources.api_pages import page_record_counts
from tillstar.sources.storage import path_exists
from tillstar.sources.tables import SALARY_PAGES


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str] | tuple[int, str, float]:
    """Unauthenticated GET; returns (status, body text) and never raises on HTTP errors.

    If the server says how many seconds to wait before the next request, they come third.
    """
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body, wait = err.read().decode("utf-8", errors="replace"), err.headers.get("Retry-After", "")
        return (err.code, body, float(wait)) if wait.isdecimal() else (err.code, body)


def page_key(resource_id: str, offset: int, fetched: dt.datetime) -> int:
    """A key for one fetch of one page, whatever else is fetched at the same moment."""
    return int.from_bytes(blake2b(f"{resource_id} {offset} {fetched.isoformat()}".encode(), digest_size=8).digest()) >> 1


def directory_fetcher(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """Replay recorded responses stored as ``{url}/{resource_id}/{offset}.json``.

    A missing file answers like an API past its last row: a good, empty page.
    """
    path = Path(url) / str(params["resource_id"]) / f"{params['offset']}.json"
    if not path.exists():
        empty = {"success": True, "result": {"records": [], "offset": params["offset"]}}
        return 200, json.dumps(empty)
    return 200, path.read_text(encoding="utf-8")


def _load_fetcher(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _records(text: str) -> list | None:
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("success") is not True:
        return None
    records = (doc.get("result") or {}).get("records")
    return records if isinstance(records, list) else None


@dataclass
class RowRange(InputPartition):
    start: int
    end: int
    promised: bool = False  # the API has said that it has all these rows


class _Settings:
    def __init__(self, options: dict):
        self.url = options["url"]
        self.resource_id = options.get("resource_id", "")
        self.page_size = int(options.get("page_size", 2000))
        self.start = int(options.get("offset", 0))
        self.max_rows = int(options["max_rows"]) if options.get("max_rows") else None
        pairs = [part.split("-") for part in options.get("ranges", "").split(",") if part]
        self.ranges = [(int(a), int(b) if b else None) for a, b in pairs]
        self.pages_per_partition = int(options.get("pages_per_partition", 4))
        self.retries = int(options.get("retries", 4))
        self.timeout = float(options.get("timeout", 30))
        self.fetcher_spec = options.get("fetcher")

    def fetch(self, offset: int, limit: int | None = None) -> tuple[int, str, list]:
        """Status, body and records of the page at ``offset``, tried until good."""
        fetcher = _load_fetcher(self.fetcher_spec)
        params = {"resource_id": self.resource_id, "limit": limit or self.page_size, "offset": offset}
        status, text, records = 0, "", None
        for attempt in range(self.retries + 1):
            wait = [0.0]
            try:
                status, text, *wait = fetcher(self.url, params, self.timeout)
            except OSError as err:
                status, text = 0, str(err)
            records = _records(text) if status == 200 else None
            if records is not None:
                return status, text, records
            time.sleep(max(min(30.0, 0.5 * 2 ** attempt), *wait, 0.0))
        raise RuntimeError(f"page at offset {offset} of {self.resource_id} stayed bad "
                           f"after {self.retries + 1} attempts (last status {status})")


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.settings = _Settings(options)

    def _end(self) -> tuple[int, bool]:
        """A row at or after the end of the data, and whether the API promises all rows before it."""
        s = self.settings
        if s.max_rows is not None:
            return s.start + s.max_rows, False
        _, text, records = s.fetch(s.start)
        total = (json.loads(text).get("result") or {}).get("total")
        if isinstance(total, int):
            return max(total, s.start), True
        if not records:
            return s.start, False
        low, high = 0, 1  # page low has records; find one that has none
        while s.fetch(s.start + high * s.page_size)[2]:
            low, high = high, high * 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if s.fetch(s.start + middle * s.page_size)[2] else (low, middle)
        return s.start + high * s.page_size, False

    def partitions(self):
        s = self.settings
        (end, promised), step = self._end(), max(1, s.pages_per_partition) * s.page_size
        wanted = [(max(a, s.start), end if b is None else min(b, end)) for a, b in s.ranges or [(s.start, None)]]
        return [RowRange(k, min(k + step, b), promised) for a, b in wanted for k in range(a, b, step)] or [RowRange(0, 0)]

    def read(self, partition: RowRange):
        s, offset = self.settings, partition.start
        while offset < partition.end:
            limit = min(s.page_size, partition.end - offset)
            status, text, records = s.fetch(offset, limit)
            if not records and partition.promised:
                raise RuntimeError(f"page at offset {offset} of {s.resource_id} is empty, though more rows should follow")
            if not records:
                break
            fetched = dt.datetime.now()
            yield (page_key(s.resource_id, offset, fetched), s.resource_id, offset, limit, fetched, status, text)
            offset += len(records)


class PagedApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self):
        return SALARY_PAGES

    def reader(self, schema):
        return PagedApiReader(self.options)


def read_paged_api(spark: SparkSession, url: str, resource_id: str, page_size: int = 2000,
                   offset: int = 0, max_rows: int | None = None,
                   **options) -> DataFrame:
    """Fetch the pages of one resource in parallel as stored-fetch rows.

    ``max_rows=2000`` with the defaults reads exactly the first page.
    """
    spark.dataSource.register(PagedApiDataSource)
    reader = (spark.read.format("paged_json_api").option("url", url)
              .option("resource_id", resource_id).option("page_size", page_size)
              .option("offset", offset))
    if max_rows is not None:
        reader = reader.option("max_rows", max_rows)
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def fetch_into_store(spark: SparkSession, url: str, resource_id: str, store_path: str,
                     page_size: int = 2000, **options) -> DataFrame:
    """Append the pages not yet stored under ``store_path`` and return the whole store.

    Raw bodies are stored before any parsing.  After a stop, a rerun finds the
    gaps between the rows of stored good pages and fetches only these.
    """
    if path_exists(spark, store_path):
        stored = spark.read.schema(SALARY_PAGES).parquet(store_path).where(F.col("resource_id") == resource_id)
        options["ranges"] = ",".join(f"{a}-{'' if b is None else b}" for a, b in missing_rows(stored))
    fresh = read_paged_api(spark, url, resource_id, page_size, **options)
    fresh.write.mode("append").parquet(store_path)
    return spark.read.schema(SALARY_PAGES).parquet(store_path)


def missing_rows(pages: DataFrame) -> list[tuple[int, int | None]]:
    """The row ranges of one resource that no good page covers; the last one is open.

    One row per gap reaches the caller, however many pages are stored.
    """
    good = page_record_counts(pages).select("page_offset", (F.col("page_offset") + F.col("record_count")).alias("end"))
    upto = F.max("end").over(Window.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1))
    gaps = good.withColumn("upto", F.coalesce(upto, F.lit(0))).filter("page_offset > upto")
    last = good.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]
    return [*sorted((r.upto, r.page_offset) for r in gaps.select("upto", "page_offset").collect()), (last, None)]
