import pytest
from tillstar.plans.salaries import record_quarantine, salary_ingest
from tillstar.sources.api_pages import RECORD_COLUMNS

WITH_SQL = ["paged_api_read", "salary_page_validation", "flatten_salary_records",
            "strip_currency", "cast_salary_numbers", "award_percentage", "salary_ingest",
            "salary_record_quarantine", "salary_column_info", "salary_by_sector_year",
            "top_earners_per_employer", "salary_year_over_year", "employer_name_variants"]


def test_any_white_space_and_large_ids(spark):
    # Made-up salary records: amounts after a tab and a no-break space, an id beyond int.
    columns = ["resource_id", "page_offset", *RECORD_COLUMNS]
    rows = [("r", 0, i, "S", "L", "F", salary, " $5.00", "E", "J", "\t2022.0 ")
            for i, salary in ((1, "\t$100.00"), (3_000_000_000, "$1.00"))]
    order = ["resource_id", "page_offset", "_id", "Sector", "Last_Name", "First_Name", "Salary", "Benefits",
             "Employer", "Job_title", "Year"]
    types = {"page_offset": "long", "_id": "long"}
    records = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in order)).select(*columns)
    typed = salary_ingest(records).collect()
    assert [(r._id, str(r.Salary), str(r.Benefits), r.Year) for r in typed] == [(1, "100.00", "5.00", 2022)]
    assert [(r._id, r.reason) for r in record_quarantine(records).collect()] == [(3_000_000_000, "missing_id")]
