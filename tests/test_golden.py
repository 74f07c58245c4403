"""Small hand-built tables with worked-out answers: ties, NULLs, year boundaries
and the quirks of the weekly customer view.  All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillstar.plans import bakery
from tillstar.sources.tables import (BAKERY_LINES, CONVERSION_FACTS, CUSTOMER_DIM, DATE_DIM,
                                     ORDER_FACTS, PRODUCT_DIM)

T = dt.datetime
SALES = [
    (1, T(2021, 12, 31, 8, 0), "BANETTE", 1, "1.00"),
    (2, T(2022, 1, 1, 8, 15), "TRADITIONAL BAGUETTE", 4, "1.20"),
    (2, T(2022, 1, 1, 8, 15), "BANETTE", 2, "1.05"),
    (3, T(2022, 1, 2, 9, 30), "CROISSANT", 5, "1.10"),
    (3, T(2022, 1, 2, 9, 30), "SAMPLE", 2, "0.00"),
    (4, T(2022, 1, 31, 8, 15), "TRADITIONAL BAGUETTE", 1, "1.20"),
    (5, T(2022, 8, 1, 10, 0), "CROISSANT", 1, "1.20"),
    (5, T(2022, 8, 1, 10, 0), "CROISSANT", 1, "1.20"),
    (5, T(2022, 8, 1, 10, 0), "TRADITIONAL BAGUETTE", 3, "1.30"),
    (5, T(2022, 8, 1, 10, 0), "ECLAIR", 2, "2.00"),
    (5, T(2022, 8, 1, 10, 0), "TART", 1, None),
    (6, T(2022, 8, 2, 11, 45), "ECLAIR", -1, "2.00"),
]


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(t, i + 1, ts, ts.date(), a, q, D(p) if p is not None else None, ts)
            for i, (t, ts, a, q, p) in enumerate(SALES)]
    return spark.createDataFrame(rows, BAKERY_LINES)


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(str(v) if isinstance(v, D) else v for v in r))
    return sorted(out, key=lambda x: tuple((v is None, str(v)) for v in x))


def test_price_range(sales):
    assert rows(bakery.article_price_range(sales)) == [
        ("BANETTE", "1.05", "1.00"), ("CROISSANT", "1.20", "1.10"), ("ECLAIR", "2.00", "2.00"),
        ("TRADITIONAL BAGUETTE", "1.30", "1.20")]


def test_second_best_and_tie_for_first(sales):
    assert rows(bakery.nth_best_seller(sales)) == [("CROISSANT", 7)]
    without_four = sales.where("ticket_number != 4")
    assert rows(bakery.nth_best_seller(without_four)) == []


def test_monthly_top(sales):
    assert rows(bakery.monthly_top_articles(sales)) == rows(sales.sparkSession.createDataFrame([
        ("TRADITIONAL BAGUETTE", 2022, 1, 5, D("6.00"), 1), ("CROISSANT", 2022, 1, 5, D("5.50"), 1),
        ("BANETTE", 2022, 1, 2, D("2.10"), 3), ("SAMPLE", 2022, 1, 2, D("0.00"), 3),
        ("TRADITIONAL BAGUETTE", 2022, 8, 3, D("3.90"), 1), ("CROISSANT", 2022, 8, 2, D("2.40"), 2),
        ("ECLAIR", 2022, 8, 1, D("2.00"), 3), ("TART", 2022, 8, 1, None, 3)],
        "a string, y int, m int, q bigint, s decimal(33,2), r int"))


def test_large_tickets_and_daily_average(sales):
    assert rows(bakery.large_tickets(sales)) == [(5, 2022, 8, 5)]
    assert rows(bakery.daily_average_revenue(sales)) == [
        (2022, 8, 1, "2.575000"), (2022, 8, 2, "-2.000000")]


def test_best_weekday(sales):
    assert rows(bakery.best_weekday_per_week(sales)) == [
        (2021, 12, 52, 5, "1.00"), (2022, 1, 5, 1, "1.20"), (2022, 1, 52, 6, "6.90"),
        (2022, 8, 31, 1, "10.30")]


def test_peak_times_lowest_share_and_rate(sales):
    assert rows(bakery.article_peak_times(sales)) == [
        ("TRADITIONAL BAGUETTE", 10, 0, 3, 2), ("TRADITIONAL BAGUETTE", 8, 15, 5, 1)]
    assert rows(bakery.monthly_lowest_articles(sales)) == [
        ("BANETTE", 2021, 12, "1.00"), ("ECLAIR", 2022, 8, "2.00"), ("SAMPLE", 2022, 1, "0.00")]
    assert rows(bakery.article_revenue_share(sales)) == [
        ("BANETTE", "15.44"), ("CROISSANT", "40.44"), ("SAMPLE", "0.00"),
        ("TRADITIONAL BAGUETTE", "44.12")]
    assert rows(bakery.monthly_order_rate(sales)) == [(2022, 1, 2, 14, "0.1429")]


def _star(spark):
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(56)]
    dates = spark.createDataFrame(
        [(int(d.strftime("%Y%m%d")), d, f"2022-W{(i // 7) + 1:02d}") for i, d in enumerate(days)],
        DATE_DIM)
    cust = spark.createDataFrame([(1, 100, "First1", "Last1"), (2, 200, "First2", "Last2"),
                                  (3, 300, "First3", "Last3")], CUSTOMER_DIM)
    prod = spark.createDataFrame([(1, "Box")], PRODUCT_DIM)

    def k(d):
        return int(d.strftime("%Y%m%d"))
    conv = spark.createDataFrame([
        (1, 1, dt.date(2022, 1, 4), k(dt.date(2022, 1, 4)), "activation", "web", 1),
        (2, 1, dt.date(2022, 1, 18), k(dt.date(2022, 1, 18)), "reactivation", "email", 3),
        (3, 2, dt.date(2022, 1, 24), k(dt.date(2022, 1, 24)), "activation", "web", None),
        (4, 2, dt.date(2022, 1, 26), k(dt.date(2022, 1, 26)), "reactivation", "email", 6)],
        CONVERSION_FACTS)
    raw = [(1, 1, 1, dt.date(2022, 1, 4), "50.00", "10.00", "40.00"),
           (2, 1, 1, dt.date(2022, 1, 6), "30.00", "0.00", "30.00"),
           (3, 1, 9, dt.date(2022, 1, 25), "20.00", "5.00", "15.00"),
           (4, 1, 1, dt.date(2022, 2, 4), "10.00", "0.00", "10.00"),
           (5, 2, 1, dt.date(2022, 1, 5), "25.00", "0.00", "25.00"),
           (6, 2, 1, dt.date(2022, 2, 1), "60.00", "0.00", "60.00"),
           (7, 3, 1, dt.date(2022, 1, 12), "5.00", "0.00", "5.00")]
    orders = spark.createDataFrame([(o, c, p, d, k(d), D(u), D(di), D(pp))
                                    for o, c, p, d, u, di, pp in raw], ORDER_FACTS)
    return conv, orders, cust, prod, dates


def plain(df):
    """All rows in order, with decimals and dates as text."""
    return sorted((tuple(str(v) if isinstance(v, (D, dt.date)) else v for v in r) for r in df.collect()), key=str)
