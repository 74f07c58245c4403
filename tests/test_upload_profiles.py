import bisect

import duckdb
import pytest
from pyspark.sql import functions as F

from tillstar.jobs import tills as jobs
from tillstar.plans.till_lines import LINE_COLUMNS, upload_profile_history
from tillstar.sources.tables import read_table

NUMBERS = {"ticket_number", "line_no", "quantity", "unit_price"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_stay_within_their_error(spark, data_root, folder):
    got = {(r.load_month, r.scope, r.column_name): r
           for r in jobs.upload_profile_history(spark, f"{data_root}/{folder}").collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lines AS SELECT *, date_trunc('month', received_at)::date AS load_month "
                f"FROM read_parquet('{data_root}/{folder}/bakery_lines.parquet')")
    months = [m for m, in con.execute("SELECT DISTINCT load_month FROM lines").fetchall()]
    assert set(got) == {(m, s, c) for m in months for s in ("load", "total") for c in LINE_COLUMNS}
    for (month, scope, column), row in got.items():
        rows, = con.execute(f"SELECT list({column}) FROM lines WHERE load_month {'=' if scope == 'load' else '<='} ?",
                            [month]).fetchone()
        values = [v for v in rows if v is not None]
        assert (row.row_count, row.non_null_count) == (len(rows), len(values))
        assert abs(row.approx_distinct - len(set(values))) <= 0.02 * len(set(values))
        if column not in NUMBERS or not values:
            assert row.min_value is row.p25 is row.p50 is row.p75 is row.max_value is None
            continue
        values = sorted(map(float, values))
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            slack = 0.01 * len(values) + 1
            assert low <= high and low - slack <= share * len(values) <= high + slack


def test_later_uploads_extend_the_summaries(spark, sf001, scratch):
    lines = read_table(spark, sf001, "bakery_lines")
    first = F.col("received_at") < "2022-03-10"
    exact = ["load_month", "scope", "column_name", "row_count", "non_null_count", "min_value", "max_value"]
    upload_profile_history(spark, lines.filter(first), f"{scratch}/a")
    parts = upload_profile_history(spark, lines.filter(~first), f"{scratch}/b", earlier=f"{scratch}/a")
    whole = upload_profile_history(spark, lines, f"{scratch}/c")
    assert sorted(map(str, parts.select(exact).collect())) == sorted(map(str, whole.select(exact).collect()))
