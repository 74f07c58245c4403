import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from tillstar.jobs import customers as jobs
from tillstar.plans import conversions
from tillstar.sources.tables import CONVERSION_FACTS, Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversions_match_a_walk_through_each_history(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    days = defaultdict(dict)
    for customer, day, number in duckdb.sql(f"""
            SELECT customer_id, order_date, order_number FROM '{tables}/order_facts.parquet'
            JOIN '{tables}/customer_dim.parquet' ON fk_customer = sk_customer""").fetchall():
        days[customer][day] = min(number, days[customer].get(day, number))
    expected = []
    for customer, history in days.items():
        last, own = None, []
        for day in sorted(history):
            if last is None or (day - last).days > 91:
                own.append([customer, day, len(own) + 1, "reactivation" if own else "activation", history[day], day])
            own[-1][-1] = last = day
        expected += map(tuple, own)
    assert sorted(map(tuple, jobs.conversions_from_orders(spark, tables).collect())) == sorted(expected)


def test_derived_facts_feed_the_conversion_sequence(spark, sf001):
    t = Tables(spark, sf001)
    found = conversions.conversions_from_orders(t.order_facts, t.customer_dim)
    facts = conversions.as_conversion_facts(found)
    assert [(f.name, f.dataType) for f in facts.schema] == [(f.name, f.dataType) for f in CONVERSION_FACTS]
    assert facts.select("conversion_id").distinct().count() == found.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reactivation_timing_matches_direct_computation(spark, data_root, folder):
    tables, as_of = f"{data_root}/{folder}", dt.date(2022, 6, 30)
    ends = defaultdict(list)
    for row in jobs.conversion_sequence(spark, tables).collect():
        if row.conversion_date <= as_of:
            followed = row.next_conversion_date is not None and row.next_conversion_date <= as_of
            until = row.next_conversion_date if followed else as_of
            ends[row.conversion_channel].append(((until - row.conversion_date).days // 7, followed))
    expected = {}
    for channel, seen in ends.items():
        waiting = 1.0
        for week, n in sorted(Counter(w for w, followed in seen if followed).items()):
            at_risk = sum(w >= week for w, _ in seen)
            waiting *= 1 - n / at_risk
            expected[channel, week] = (at_risk, n, pytest.approx(1 - waiting))
    rows = jobs.reactivation_timing(spark, tables).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected
    assert len(rows) == len(expected)
