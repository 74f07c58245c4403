import datetime as dt

from tillstar.jobs import bakery


def test_report_batch_stores_every_report(spark, sf001):
    summary = {r.report: r for r in bakery.bakery_report_batch(spark, sf001).collect()}
    assert set(summary) == set(bakery.REPORTS)
    for name, row in summary.items():
        assert row.row_count == getattr(bakery, name)(spark, sf001).count()
