import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from tillstar.jobs import tills as jobs
from tillstar.plans.sales_star import check_star, load_star
from tillstar.sources.tables import SCHEMAS, read_table


def line(ticket, number, article, received, quantity=1, price="2.00", day=3):
    at = dt.datetime(2022, 5, day, 9)
    return (ticket, number, at, at.date(), article, quantity, Decimal(price), dt.datetime(2022, 6, received))


def uploads(spark, *rows):
    columns = ["ticket_number", "line_no", "sale_datetime", "sale_date", "article", "quantity", "unit_price",
               "received_at"]
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS["bakery_lines"]}
    return spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))


def test_star_names_articles_and_keeps_the_latest_version(spark, scratch):
    star = load_star(spark, uploads(
        spark, line(1, 1, "Pain", 1), line(1, 1, " pain ", 2, quantity=3), line(1, 2, "PAIN", 1), line(2, 1, "PAIN", 1),
        line(2, 2, None, 1), line(2, 2, None, 1)), f"{scratch}/one")
    assert {(r.ticket_number, r.line_no): (r.article_key, r.article_name, r.revenue) for r in star.collect()} == {
        (1, 1): ("PAIN", "PAIN", Decimal("6.00")), (1, 2): ("PAIN", "PAIN", Decimal("2.00")),
        (2, 1): ("PAIN", "PAIN", Decimal("2.00")), (2, 2): (None, None, Decimal("2.00"))}


def test_loads_in_any_split_agree_and_keep_known_articles(spark, scratch):
    first, second = [line(1, 1, "Pain", 1), line(1, 2, "Flan", 1)], [line(1, 2, "pain", 2), line(3, 1, "pain", 2, day=4)]
    load_star(spark, uploads(spark, *first), f"{scratch}/a")
    split = load_star(spark, uploads(spark, *second), f"{scratch}/b", earlier=f"{scratch}/a")
    whole = load_star(spark, uploads(spark, *second, *first), f"{scratch}/c")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))
    before, after = ({r.article_key: r.article_id for r in spark.read.parquet(f"{scratch}/{x}/articles").collect()}
                     for x in "ab")
    assert before == after


def test_a_sale_without_its_article_fails_the_check(spark, scratch):
    load_star(spark, uploads(spark, line(1, 1, "Pain", 1)), scratch + "/star")
    articles, dates, sales = (spark.read.parquet(f"{scratch}/star/{x}") for x in ("articles", "dates", "sales"))
    with pytest.raises(ValueError, match="1 without an article"):
        check_star(sales, articles.filter(F.lit(False)), dates)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_holds_every_line_once(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    star = jobs.sales_star_load(spark, tables)
    keys = read_table(spark, tables, "bakery_lines").select("ticket_number", "line_no").distinct()
    assert star.count() == star.select("ticket_number", "line_no").distinct().count() == keys.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_drivers_match_exact_fractions(spark, data_root, folder):
    tables, sums = f"{data_root}/{folder}", defaultdict(Counter)
    for article, year, quantity, price in duckdb.sql(f"""
            SELECT article, year(sale_datetime), quantity, unit_price FROM '{tables}/bakery_lines.parquet'
            WHERE year(sale_datetime) IN (2021, 2022) AND quantity IS NOT NULL AND unit_price IS NOT NULL""").fetchall():
        sums[article][year, "n"] += quantity
        sums[article][year, "money"] += quantity * price
    rows = jobs.revenue_change_drivers(spark, tables).collect()
    assert len(rows) == len(sums)
    for r in rows:
        s = sums[r.article]
        n0, n1, m0, m1 = s[2021, "n"], s[2022, "n"], s[2021, "money"], s[2022, "money"]
        volume, assortment = Decimal(0), m1 - m0
        if n0 > 0 and n1 > 0:
            cents = Fraction(n1 - n0) * Fraction(m0) * 100 / n0
            volume = Decimal(int(abs(cents) + Fraction(1, 2))).copy_sign(Decimal(1 if cents >= 0 else -1)) / 100
            assortment = Decimal(0)
        assert tuple(r)[1:] == (n0, n1, m0, m1, m1 - m0, volume, m1 - m0 - volume - assortment, assortment)
