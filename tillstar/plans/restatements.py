"""How a month's revenue changed after it was first reported.

Each ticket line leaves one entry per month end at which its counting version
changed: the new version's amount in, the old one's out.  Summed entries are
few (months, not lines), and every report row follows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import line_revenue
from tillstar.sources.storage import store_and_read

LINE = ["ticket_number", "line_no"]


def entries(lines: DataFrame) -> DataFrame:
    """Changes in lines and revenue by sale month, closing (``at``) and the line's first closing (``known_at``).

    A row belongs to the first month end after its receipt.  The latest
    received version of a line counts; ties go to the greatest quantity,
    price, article and sale time, NULL lowest.
    """
    version = F.struct("received_at", "quantity", "unit_price", "article", "sale_datetime",
                       F.trunc("sale_datetime", "month").alias("sale_month"),
                       F.coalesce(line_revenue(), F.lit(0)).alias("revenue"))
    latest = (lines.groupBy(*LINE, F.add_months(F.trunc("received_at", "month"), 1).alias("at"))
              .agg(F.max(version).alias("now")))
    in_time = Window.partitionBy(*LINE).orderBy("at")
    changes = F.array(
        F.struct(F.col("now.sale_month").alias("sale_month"), F.lit(1).alias("lines"), F.col("now.revenue").alias("revenue")),
        F.struct(F.col("before.sale_month").alias("sale_month"), F.lit(-1).alias("lines"),
                 (-F.col("before.revenue")).alias("revenue")))
    return (latest.select("*", F.lag("now").over(in_time).alias("before"), F.min("at").over(in_time).alias("known_at"))
            .select("at", "known_at", F.inline(changes)).where("sale_month IS NOT NULL")
            .groupBy("sale_month", "at", "known_at")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))


def restatements(lines: DataFrame) -> DataFrame:
    """Revenue of every month at each later month end, split into new lines and corrections.

    ``new_revenue`` comes from lines first received since the month's previous
    row; ``corrected_revenue`` is the rest of the change.  A month's first row
    is new as a whole.
    """
    stored = store_and_read(entries(lines), "restatements")
    last = stored.agg(F.max("at")).scalar()
    closings = (stored.groupBy("sale_month").agg(F.min("at").alias("start"))
                .select("sale_month", F.greatest("start", F.add_months("sale_month", 1)).alias("start"), last.alias("last"))
                .where("start <= last")
                .select("sale_month", F.explode(F.expr("sequence(start, last, INTERVAL 1 MONTH)")).alias("closed_at")))
    by_month = Window.partitionBy("sale_month").orderBy("closed_at")
    totals = (closings.join(stored, "sale_month").where("at <= closed_at")
              .groupBy("sale_month", "closed_at")
              .agg(F.sum("lines").alias("line_count"), F.sum("revenue").cast("decimal(33,2)").alias("total"))
              .where("line_count > 0")
              .select("*", F.lag("closed_at").over(by_month).alias("previous"),
                      F.lag("total").over(by_month).alias("previous_total")))
    new = F.sum(F.when(F.col("previous").isNull() | (F.col("known_at") > F.col("previous")), F.col("revenue")))
    return (totals.join(stored, "sale_month").where("at <= closed_at")
            .groupBy("sale_month", "closed_at", "line_count", "total", "previous_total")
            .agg(F.coalesce(new, F.lit(0)).cast("decimal(33,2)").alias("new_revenue"))
            .select("sale_month", "closed_at", "line_count", F.col("total").alias("revenue"), "new_revenue",
                    F.coalesce(F.col("total") - F.col("previous_total") - F.col("new_revenue"), F.lit(0))
                    .cast("decimal(38,2)").alias("corrected_revenue")))
