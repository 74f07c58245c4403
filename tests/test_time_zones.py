"""Reports on local shop time must not depend on the session's time zone."""

import pytest

from tillstar.jobs import bakery, tills

from compare import normalise


@pytest.mark.parametrize("job", [bakery.monthly_top_articles, bakery.large_tickets, bakery.daily_average_revenue,
                                 bakery.monthly_order_rate, tills.late_line_report])
def test_rows_are_equal_in_every_zone(spark, sf001, job):
    found = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "Europe/Paris"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found.append(normalise(job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found[0] == found[1] == found[2]
    assert found[0]
