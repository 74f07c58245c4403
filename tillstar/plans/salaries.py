"""Salary-disclosure ingestion: cleaning, typing, profiling and analysis.

Input is the flattened record table (``tillstar.sources.api_pages``): one row
per record with raw text fields.  Cleaning is column expressions only, so the
whole flow is one narrow, shuffle-free stage per page partition:

``strip_currency``      remove every ``$`` and ``,`` from Salary and Benefits
``cast_salary_numbers`` numbers from text; malformed values fail (strict) or become NULL
``award_percentage``    Benefits / Salary * 100, rounded half to even to 3 places
``salary_ingest``       the typed table that is loaded into the warehouse
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import rint_places
from tillstar.operators.cleaning import (DECIMAL_PATTERN, INTEGRAL_PATTERN, add_percentage,
                                        cast_numeric, parse_number, strip_characters)
from tillstar.operators.cleaning import tail_rows as generic_tail_rows
from tillstar.functions.text import lower_key, trim_spaces
from tillstar.operators.quantiles import exact_quantiles
from tillstar.operators.ranking import top_ranked
from tillstar.operators.variants import name_variants
from tillstar.sources.storage import store_and_read
from tillstar.sources.api_pages import RECORD_COLUMNS, TEXT_COLUMNS, current_pages, explode_records

MAX_TEXT = 255

INGEST_COLUMNS = ["_id", "Sector", "Last_Name", "First_Name", "Salary", "Benefits",
                  "Employer", "Job_title", "Year", "Award_percentage"]
# Declared column types of the warehouse table.
INGEST_TYPES = {"_id": "INT", "Sector": "VARCHAR(255)", "Last_Name": "VARCHAR(255)",
                "First_Name": "VARCHAR(255)", "Salary": "DECIMAL(20,2)",
                "Benefits": "DECIMAL(20,2)", "Employer": "VARCHAR(255)",
                "Job_title": "VARCHAR(255)", "Year": "INT", "Award_percentage": "DECIMAL(10,3)"}


def _amount_text(col: str) -> Column:
    """Amount text with currency marks removed and surrounding white space ignored."""
    return trim_spaces(F.translate(F.col(col), "$,", ""))


def _decimal_ok(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def _integral_ok(text: Column) -> Column:
    return text.rlike(INTEGRAL_PATTERN)


def _malformed(text: Column, ok: Column) -> Column:
    """Non-empty text that fails its pattern (NULL and empty are not malformed)."""
    return text.isNotNull() & (text != "") & ~ok


def parse_year(col: str) -> Column:
    return parse_number(F.col(col), "int")


def strip_currency(records: DataFrame) -> DataFrame:
    """Remove every ``$`` and ``,`` from Salary and Benefits; nothing else changes."""
    return strip_characters(records, ("Salary", "Benefits"), "$,")


def cast_salary_numbers(stripped: DataFrame, strict: bool = False) -> DataFrame:
    """Salary and Benefits as doubles and Year as an integer.

    Surrounding white space is ignored; NULL, empty or blank text gives NULL.
    Malformed text gives NULL, or with ``strict`` fails the job with an error
    naming the column and value.
    """
    return cast_numeric(stripped, {"Salary": "double", "Benefits": "double", "Year": "int"},
                        strict=strict)


def award_percentage(numbers: DataFrame) -> DataFrame:
    """``rint(Benefits / Salary * 100 * 1000) / 1000`` in doubles; NULL when Salary is 0."""
    return add_percentage(numbers, "Benefits", "Salary", "Award_percentage", 3)


def _text_fits(max_len: int = MAX_TEXT) -> Column:
    ok = F.lit(True)
    for c in TEXT_COLUMNS:
        ok = ok & F.coalesce(F.length(c) <= max_len, F.lit(True))
    return ok


def clean_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed salary rows from raw records; see :func:`salary_ingest`.

    ``keep`` names extra input columns carried through unchanged.
    """
    salary = parse_amount_text("Salary")
    benefits = parse_amount_text("Benefits")
    award = F.when(salary != 0, benefits.cast("double") / salary.cast("double") * F.lit(100.0))
    return (records.where(F.col("_id").try_cast("int").isNotNull() & _text_fits())
            .select(*keep, F.col("_id").try_cast("int").alias("_id"), "Sector", "Last_Name",
                    "First_Name", salary.alias("Salary"), benefits.alias("Benefits"),
                    "Employer", "Job_title", parse_year("Year").alias("Year"),
                    rint_places(award, 3).cast("decimal(10,3)").alias("Award_percentage")))


def parse_amount_text(col: str) -> Column:
    text = _amount_text(col)
    return F.when(_decimal_ok(text), text.try_cast("decimal(20,2)"))


def salary_ingest(records: DataFrame) -> DataFrame:
    """The typed salary table from flattened records of the current page fetches.

    Records without an integer ``_id`` or with a text value over 255
    characters are left out (see :func:`record_quarantine`).  Amounts lose
    ``$`` and ``,`` and surrounding space and become ``decimal(20,2)``, NULL
    when missing or malformed.  Year is an integer read from ``2022`` or
    ``2022.0``.  Award_percentage is Benefits / Salary * 100 in doubles,
    rounded half to even to 3 places.
    """
    return clean_records(records)


def record_quarantine(records: DataFrame) -> DataFrame:
    """One row per problem found in a raw record, in one pass over the records.

    Reasons: missing_id, text_too_long, malformed_salary, malformed_benefits,
    malformed_year; ``value`` is the offending raw text where there is one.
    """
    too_long = ~_text_fits()
    salary, benefits = _amount_text("Salary"), _amount_text("Benefits")
    year = trim_spaces(F.col("Year"))
    def check(reason: str, value: Column, failed: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), value.cast("string").alias("value"),
                        failed.alias("failed"))

    checks = F.array(
        check("missing_id", F.col("_id"), F.col("_id").try_cast("int").isNull()),
        check("text_too_long", F.lit(None), too_long),
        check("malformed_salary", F.col("Salary"), _malformed(salary, _decimal_ok(salary))),
        check("malformed_benefits", F.col("Benefits"),
              _malformed(benefits, _decimal_ok(benefits))),
        check("malformed_year", F.col("Year"), _malformed(year, _integral_ok(year))))
    found = F.filter(checks, lambda c: c.getField("failed"))
    return (records.select("resource_id", "page_offset", "_id", F.inline(found))
            .select("resource_id", "page_offset", "_id", "reason", "value"))


def tail_rows(records: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` records with the greatest ``_id``, in ascending ``_id`` order."""
    return generic_tail_rows(records, "_id", n)


# Analyses of the typed table ----------------------------------------------------

def salary_by_sector_year(salaries: DataFrame, persist_input: bool = False) -> DataFrame:
    """Headcount, mean and exact median salary, and total benefits per sector and year.

    The median comes from a distributed selection (no group is held in one
    buffer); NULL sectors and years are groups of their own.  With
    ``persist_input`` the input (read by both the sums and the selection) is
    kept on the executors while the small result is computed and stored.
    """
    if persist_input:
        source = salaries.persist(StorageLevel.MEMORY_AND_DISK)
        result = store_and_read(salary_by_sector_year(source), "salary_by_sector_year")
        source.unpersist()
        return result
    stats = (salaries.groupBy("Sector", "Year")
             .agg(F.count("*").alias("records"),
                  F.count("Salary").alias("salary_count"),
                  F.avg(F.col("Salary").cast("double")).alias("mean_salary"),
                  F.sum("Benefits").alias("total_benefits"),
                  F.avg(F.col("Award_percentage").cast("double")).alias("mean_award_percentage")))
    medians = exact_quantiles(salaries, "Salary", ["Sector", "Year"], [0.5]).select(
        F.col("Sector").alias("_s"), F.col("Year").alias("_y"),
        F.col("value").alias("median_salary"))
    joined = stats.join(medians, stats.Sector.eqNullSafe(medians._s)
                        & stats.Year.eqNullSafe(medians._y), "left")
    return joined.select("Sector", "Year", "records", "salary_count", "mean_salary",
                         "median_salary", "total_benefits", "mean_award_percentage")


def top_earners_per_employer(salaries: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest salaries at every employer and year, ties kept."""
    kept = salaries.where(F.col("Employer").isNotNull() & F.col("Year").isNotNull()
                          & F.col("Salary").isNotNull())
    ranked = top_ranked(kept, ["Employer", "Year"], "Salary", k, name="salary_rank")
    return ranked.select("Employer", "Year", "_id", "Last_Name", "First_Name", "Salary",
                         "salary_rank")


def salary_quantiles_by_sector_approx(salaries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th salary percentiles per sector and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges sketches map-side.
    """
    q = F.percentile_approx("Salary", [0.1, 0.5, 0.9], accuracy)
    return (salaries.where(F.col("Salary").isNotNull())
            .groupBy("Sector", "Year")
            .agg(F.count("*").alias("salary_count"), q.alias("_q"))
            .select("Sector", "Year", "salary_count",
                    F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def salary_year_over_year(salaries: DataFrame) -> DataFrame:
    """The same person at the same employer in consecutive years, with the salary change.

    A person key is the normalised (first, last, employer) names; keys seen
    more than once in a year are ambiguous and left out for that year.  The
    year-to-year match is an equi-join on the key and ``year - 1``.
    """
    keyed = (salaries.where(F.col("Year").isNotNull() & F.col("Salary").isNotNull()
                            & F.col("First_Name").isNotNull() & F.col("Last_Name").isNotNull()
                            & F.col("Employer").isNotNull())
             .select(lower_key("First_Name").alias("first_key"),
                     lower_key("Last_Name").alias("last_key"),
                     lower_key("Employer").alias("employer_key"),
                     F.col("Year").alias("year"), "Salary"))
    once = (keyed.groupBy("first_key", "last_key", "employer_key", "year")
            .agg(F.count("*").alias("_n"), F.max("Salary").alias("salary"))
            .where(F.col("_n") == 1).drop("_n"))
    prior = once.select("first_key", "last_key", "employer_key",
                        (F.col("year") + 1).alias("year"), F.col("salary").alias("prior_salary"))
    joined = once.join(prior, ["first_key", "last_key", "employer_key", "year"])
    change = F.when(F.col("prior_salary") != 0,
                    (F.col("salary").cast("double") - F.col("prior_salary").cast("double"))
                    / F.col("prior_salary").cast("double") * F.lit(100.0))
    return joined.select("first_key", "last_key", "employer_key", "year", "salary",
                         "prior_salary", change.alias("change_pct"))


def employer_name_variants(salaries: DataFrame) -> DataFrame:
    """Employer names spelled in several ways differing only in case or white space."""
    return name_variants(salaries, "Employer", lower_key("Employer"), "employer_key", "records")


def salary_outliers(salaries: DataFrame, threshold: float = 3.5, min_peers: int = 5,
                    accuracy: int = 10_000) -> DataFrame:
    """Flag salaries and benefits far from their peers (same sector, employer and job title).

    A robust z-score ``0.6745 * |x - median| / MAD`` per peer group, with the
    median and the median absolute deviation from ``percentile_approx``
    (bounded memory per group, merged map-side).  Groups with fewer than
    ``min_peers`` values or a zero MAD flag nothing.  One row per flagged
    (record, measure).
    """
    group = ["Sector", "Employer", "Job_title"]
    long = salaries.select("_id", "Year", *group, F.inline(F.array(
        F.struct(F.lit("salary").alias("measure"), F.col("Salary").cast("double").alias("value")),
        F.struct(F.lit("benefits").alias("measure"),
                 F.col("Benefits").cast("double").alias("value"))))).where(
        F.col("value").isNotNull())
    keys = [*group, "measure"]
    medians = long.groupBy(*keys).agg(F.count("*").alias("peer_count"),
                                      F.percentile_approx("value", 0.5, accuracy)
                                      .alias("group_median"))
    with_median = long.join(medians.where(F.col("peer_count") >= min_peers), keys)
    deviation = F.abs(F.col("value") - F.col("group_median"))
    mads = (with_median.groupBy(*keys)
            .agg(F.percentile_approx(deviation, 0.5, accuracy).alias("group_mad")))
    scored = (with_median.join(mads.where(F.col("group_mad") > 0), keys)
              .withColumn("robust_z", F.lit(0.6745) * deviation / F.col("group_mad")))
    return (scored.where(F.col("robust_z") > threshold)
            .select("_id", "Year", *group, "measure", "value", "group_median", "group_mad",
                    "peer_count", "robust_z"))


def ingest_from_pages(pages: DataFrame) -> DataFrame:
    """The typed salary table straight from stored page fetches."""
    records = explode_records(current_pages(pages), ["resource_id", "page_offset"])
    return salary_ingest(records.select("resource_id", "page_offset", *RECORD_COLUMNS))
