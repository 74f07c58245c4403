import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillstar.jobs import salaries, tills
from tillstar.sources.tables import read_table

from compare import duckdb_rows


def test_distinct_tickets_within_two_percent(spark, sf001):
    got = {(r.sale_year, r.sale_month): r.approx_tickets
           for r in tills.distinct_tickets_per_month_approx(spark, sf001).collect()}
    _, exact = duckdb_rows("SELECT year(sale_datetime), month(sale_datetime), "
                           "count(DISTINCT ticket_number) FROM bakery_lines GROUP BY ALL", sf001)
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= 0.02 * n


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    positions = [i for i, v in enumerate(values) if v == got]
    return any(abs(p + 1 - q * n) <= tol * n + 1 for p in positions)


def test_ticket_size_quantiles_rank_error(spark, sf001):
    lines = read_table(spark, sf001, "bakery_lines")
    sizes = (lines.groupBy("ticket_number")
             .agg(F.count("*").alias("n"), F.min("sale_datetime").alias("t"))
             .select(F.year("t").alias("y"), F.month("t").alias("m"), "n").toPandas())
    for r in tills.ticket_size_quantiles_approx(spark, sf001).collect():
        month = sizes[(sizes.y == r.sale_year) & (sizes.m == r.sale_month)].n.tolist()
        assert r.ticket_count == len(month)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(month, q, v)


def test_salary_quantiles_rank_error(spark, sf001):
    typed = salaries.salary_ingest(spark, sf001).where(F.col("Salary").isNotNull()).toPandas()
    for r in salaries.salary_quantiles_by_sector_approx(spark, sf001).collect():
        group = typed[(typed.Sector.fillna("\0") == (r.Sector if r.Sector is not None else "\0"))
                      & (typed.Year.fillna(-1) == (r.Year if r.Year is not None else -1))]
        values = [float(v) for v in group.Salary]
        assert r.salary_count == len(values)
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, q, float(v))


def test_heavy_hitters_are_exact(spark, sf001):
    rows = {r.article: r.est_quantity for r in tills.heavy_hitter_articles_approx(spark, sf001).collect()}
    _, per = duckdb_rows("SELECT article, sum(quantity) FROM bakery_lines "
                         "WHERE article IS NOT NULL AND quantity > 0 GROUP BY 1", sf001)
    total = sum(q for _, q in per)
    assert rows == {a: q for a, q in per if q >= 0.01 * total}


def test_frequent_sets_match_brute_force(spark, sf001):
    lines = read_table(spark, sf001, "bakery_lines").where(F.col("article").isNotNull())
    baskets = (lines.select("ticket_number", "article").distinct().toPandas()
               .groupby("ticket_number").article.apply(frozenset).tolist())
    n = len(baskets)
    counts = {}
    for b in baskets:
        for k in range(1, 4):
            for combo in itertools.combinations(sorted(b), k):
                counts[combo] = counts.get(combo, 0) + 1
    expected = {c: v for c, v in counts.items() if v * 100 >= n}
    got = {tuple(r["items"]): r.ticket_count
           for r in tills.frequent_article_sets(spark, sf001).collect()}
    assert max(len(k) for k in got) <= 3
    assert got == expected


@pytest.mark.parametrize("exact", [True, False])
def test_salary_profile_against_pandas(spark, sf001, exact):
    job = salaries.salary_column_profile if exact else salaries.salary_column_profile_approx
    got = {r.column_name: r for r in job(spark, sf001).collect()}
    df = salaries.salary_ingest(spark, sf001).toPandas()
    assert list(got) == list(df.columns)
    for col in ["_id", "Salary", "Benefits", "Year", "Award_percentage"]:
        s = pd.to_numeric(df[col].dropna().astype(float))
        r = got[col]
        assert r["count"] == len(s) and r.unique is None and r.top is None
        assert r.mean == pytest.approx(s.mean(), rel=1e-9)
        assert r.std == pytest.approx(s.std(ddof=1), rel=1e-9)
        assert (r.min, r.max) == (s.min(), s.max())
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if exact:
                assert v == pytest.approx(s.quantile(q), rel=1e-9)
            else:
                assert _rank_ok(s.tolist(), q, v)
    for col in ["Sector", "Last_Name", "First_Name", "Employer", "Job_title"]:
        s = df[col].dropna()
        counts = s.value_counts()
        top = min(v for v, c in counts.items() if c == counts.max())
        r = got[col]
        assert (r["count"], r.top, r.freq) == (len(s), top, counts.max())
        assert abs(r.unique - s.nunique()) <= 0.02 * s.nunique()
        assert r.mean is None


def test_sales_profile_types(spark, sf001):
    got = {r.column_name: r for r in tills.sales_table_profile(spark, sf001).collect()}
    assert got["sale_datetime"].mean is None and got["sale_datetime"]["count"] > 0
    assert got["article"].top is not None and got["quantity"].top is None


def test_tail_rows_are_the_greatest_ids(spark, sf001):
    tail = [r._id for r in salaries.salary_tail_rows(spark, sf001).collect()]
    ids = sorted(r._id for r in salaries.flatten_salary_records(spark, sf001)
                 .where("_id IS NOT NULL").select("_id").collect())
    assert tail == ids[-5:]


def test_outliers_are_far_from_peers(spark, sf001):
    rows = salaries.salary_outliers(spark, sf001).collect()
    for r in rows:
        assert r.peer_count >= 5 and r.robust_z > 3.5


def test_strict_cast_names_the_malformed_value(spark, sf001):
    from tillstar.plans.salaries import cast_salary_numbers
    stripped = salaries.strip_currency(spark, sf001)
    with pytest.raises(Exception, match="malformed"):
        cast_salary_numbers(stripped, strict=True).collect()
