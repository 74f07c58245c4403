"""Stored responses of a paged JSON API, and the records inside them.

A stored fetch is one row ``(page_id, resource_id, page_offset, page_limit,
fetched_at, http_status, body)``.  A fetch is *good* when the status is 200
and the body is a complete JSON object whose ``success`` member is ``true``
and whose ``result.records`` is an array.  Per ``(resource_id, page_offset)``
the good fetch with the latest ``fetched_at`` (then highest ``page_id``) is the
page's current version.

Bodies are parsed with declared schemas (no inference).  Each parse is a
JVM-side expression, so pages are decoded where they are stored, in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record keys of the salary disclosure, in the order they are published, and
# the column names used for them here (a space becomes an underscore).
RECORD_KEYS = ["_id", "Sector", "Last Name", "First Name", "Salary", "Benefits",
               "Employer", "Job title", "Year"]
RECORD_COLUMNS = [k.replace(" ", "_") for k in RECORD_KEYS]
TEXT_COLUMNS = ["Sector", "Last_Name", "First_Name", "Employer", "Job_title"]

_RECORDS_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(k, T.StringType()) for k in RECORD_KEYS]))
_SUCCESS_SCHEMA = T.StructType([T.StructField("success", T.BooleanType())])
_RESULT_SCHEMA = T.StructType([T.StructField("result", T.StructType(
    [T.StructField("records", T.StringType())]))])

REASONS = ["http_error", "not_json", "not_success", "no_records"]


def with_checks(pages: DataFrame) -> DataFrame:
    """Add ``_records`` (raw JSON text of result.records) and ``reason`` (NULL when good).

    The reason is the first failing check in the order http_error, not_json,
    not_success, no_records.
    """
    body = F.col("body")
    is_object = F.json_object_keys(body).isNotNull()
    success = F.from_json(body, _SUCCESS_SCHEMA).getField("success")
    records = F.from_json(body, _RESULT_SCHEMA).getField("result").getField("records")
    is_array = F.json_array_length(records).isNotNull()
    reason = (F.when(F.col("http_status") != 200, F.lit("http_error"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
              .when(~F.coalesce(success, F.lit(False)), F.lit("not_success"))
              .when(~F.coalesce(is_array, F.lit(False)), F.lit("no_records")))
    return pages.withColumn("reason", reason).withColumn(
        "_records", F.when(F.col("reason").isNull(), records))


def current_pages(pages: DataFrame) -> DataFrame:
    """The current good fetch of every page, with its raw records text.

    One aggregation keyed by page; ``max(struct(...))`` picks the latest
    fetch map-side, so a page fetched many times ships one row per task.
    """
    good = with_checks(pages).where(F.col("reason").isNull())
    latest = F.max(F.struct("fetched_at", "page_id", "_records")).alias("_latest")
    return (good.groupBy("resource_id", "page_offset").agg(latest)
            .select("resource_id", "page_offset",
                    F.col("_latest.page_id").alias("page_id"),
                    F.col("_latest.fetched_at").alias("fetched_at"),
                    F.col("_latest._records").alias("_records")))


def explode_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``_records``, with its 0-based ``position``."""
    parsed = pages.select(*keep, F.posexplode(F.from_json("_records", _RECORDS_SCHEMA))
                          .alias("position", "_rec"))
    fields = [F.col("_rec").getField(k).alias(c) for k, c in zip(RECORD_KEYS, RECORD_COLUMNS)]
    out = parsed.select(*keep, "position", *fields)
    ident = F.col("_id")
    return out.withColumn("_id", F.when(ident.rlike(r"^-?[0-9]+$"), ident.try_cast("bigint")))


def flatten_records(pages: DataFrame) -> DataFrame:
    """One row per record of each page's current good fetch, raw text fields unchanged."""
    current = current_pages(pages)
    return explode_records(current, ["resource_id", "page_offset"]).select(
        "resource_id", "page_offset", *RECORD_COLUMNS)


def page_record_counts(pages: DataFrame) -> DataFrame:
    """Per page with a good fetch: the current fetch and its number of records."""
    return current_pages(pages).select(
        "resource_id", "page_offset", "page_id", "fetched_at",
        F.json_array_length("_records").cast("bigint").alias("record_count"))


def page_validation(pages: DataFrame) -> DataFrame:
    """Every failed fetch with its reason and whether a good fetch of the page exists."""
    checked = with_checks(pages).select("page_id", "resource_id", "page_offset",
                                        "http_status", "reason")
    recovered = (checked.groupBy("resource_id", "page_offset")
                 .agg(F.count_if(F.col("reason").isNull()).alias("_good")))
    return (checked.where(F.col("reason").isNotNull())
            .join(recovered, ["resource_id", "page_offset"])
            .select("page_id", "resource_id", "page_offset", "http_status", "reason",
                    (F.col("_good") > 0).alias("recovered")))
