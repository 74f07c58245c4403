"""Fetch a list of API pages into a stored table, asking again for those with a bad answer.

Every answer is stored, good or bad, with the number of its attempt.  Each wave reads from the
store which pages still lack a good answer and requests these in parallel.  A page's state is
nothing but its stored answers, so a run that stops anywhere is simply started again.

A live API is asked politely: all tasks share one budget of requests a second, a failed page is
asked again only after a growing pause, and a server that names a time to wait is obeyed.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.api_pages import with_checks
from tillstar.sources.paged_api import http_get, page_key
from tillstar.sources.storage import path_exists
from tillstar.sources.tables import SALARY_PAGES

ANSWERS = T.StructType([*SALARY_PAGES, T.StructField("attempt", T.IntegerType())])
_STORED = T.StructType([*ANSWERS, T.StructField("good", T.BooleanType())])
_PAGE = ["resource_id", "page_offset"]


def over_http(url: str, timeout: float = 30.0,
              fetcher: Callable[[str, dict, float], tuple] = http_get,
              per_second: float = 10.0, tasks: int = 4) -> Callable[[DataFrame], DataFrame]:
    """A ``request`` for :func:`fetch_pages` that asks a live API; a failed connection has status 0.

    ``tasks`` requests are under way at most, and no more than ``per_second`` start in a second:
    each task leaves ``tasks / per_second`` seconds between its own.  ``fetcher`` may return
    the seconds to wait before the next request as a third value.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        due = 0.0
        for batch in batches:
            for page in batch.itertuples():
                if page.attempt > 1 and not due:
                    time.sleep(min(60.0, 0.1 * 2 ** page.attempt))
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + tasks / per_second
                params = {"resource_id": page.resource_id, "limit": page.page_limit, "offset": page.page_offset}
                try:
                    status, body, *wait = fetcher(url, params, timeout)
                except OSError as error:
                    status, body, wait = 0, str(error), []
                due = max([due, *(time.monotonic() + seconds for seconds in wait)])
                now = dt.datetime.now()
                yield pd.DataFrame([(page_key(page.resource_id, page.page_offset, now), page.resource_id, page.page_offset,
                                     page.page_limit, now, status, body, page.attempt)], columns=ANSWERS.names)
    return lambda pages: pages.repartition(tasks).mapInPandas(ask, ANSWERS)


def fetch_pages(pages: DataFrame, request: Callable[[DataFrame], DataFrame], store: str,
                attempts: int | None = 8) -> DataFrame:
    """Request ``pages`` until each has a good answer in ``store``; return all stored answers.

    ``pages`` has one row per ``resource_id, page_offset`` with its ``page_limit``.  ``request``
    gets the open pages with the number of the coming ``attempt`` and returns the answers.  A page
    is given up after ``attempts`` (None: never) or when it gets no answer; a warning tells how many stay bad.
    """
    spark = pages.sparkSession
    while True:
        todo = pages.select(*_PAGE, "page_limit").withColumn("attempt", F.lit(1))
        if path_exists(spark, store):
            asked = (spark.read.schema(_STORED).parquet(store).groupBy(*_PAGE)
                     .agg(F.max("attempt").alias("asked"), F.max("good").alias("good")))
            todo = (todo.join(asked, _PAGE, "left").filter("good IS NULL OR NOT good")
                    .withColumn("attempt", F.coalesce("asked", F.lit(0)) + 1).drop("asked", "good"))
        if attempts is not None:
            todo = todo.filter(F.col("attempt") <= attempts)
        wave = Observation()
        (with_checks(request(todo)).select(*ANSWERS.names, F.col("reason").isNull().alias("good"))
         .observe(wave, F.count("*").alias("answers")).write.mode("append").parquet(store))
        if not wave.get["answers"]:
            break
    stored = spark.read.schema(_STORED).parquet(store)
    bad = stored.groupBy(*_PAGE).agg(F.max("good").alias("good")).filter("NOT good").count()
    if bad:
        logging.getLogger(__name__).warning("%d pages have no good answer", bad)
    return stored.drop("good")
