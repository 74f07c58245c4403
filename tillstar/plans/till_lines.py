"""Operational views of the till-line table: summaries, data quality, curation, sketches.

All functions take the ticket-line table (``bakery_lines`` schema).  Lines
count as stored (replays and corrections again) unless a function says it
curates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import hours_between, in_year, weekday_sunday0
from tillstar.functions.money import exact_ratio, line_revenue
from tillstar.functions.text import trim_spaces, upper_key
from tillstar.operators import column_summaries
from tillstar.operators.variants import name_variants

LINE_COLUMNS = ["ticket_number", "line_no", "sale_datetime", "sale_date", "article",
                "quantity", "unit_price", "received_at"]


def ticket_totals(lines: DataFrame) -> DataFrame:
    """One row per ticket: first sale time, lines, distinct articles, quantity, revenue."""
    return (lines.groupBy("ticket_number")
            .agg(F.min("sale_datetime").alias("sale_datetime"),
                 F.count("*").alias("line_count"),
                 F.count_distinct("article").alias("article_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum(line_revenue()).alias("revenue")))


def article_month_summary(lines: DataFrame) -> DataFrame:
    """Monthly lines, quantity, revenue, refund lines and free lines per article."""
    return (lines.groupBy("article", F.year("sale_datetime").alias("sale_year"),
                          F.month("sale_datetime").alias("sale_month"))
            .agg(F.count("*").alias("line_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum(line_revenue()).alias("revenue"),
                 F.count_if(F.col("quantity") < 0).alias("refund_lines"),
                 F.count_if(F.col("unit_price") == 0).alias("free_lines")))


def weekday_hour_revenue(lines: DataFrame) -> DataFrame:
    """Revenue, lines and distinct tickets by weekday (Sunday = 0) and hour of day."""
    return (lines.groupBy(weekday_sunday0("sale_datetime").alias("sale_day"),
                          F.hour("sale_datetime").alias("sale_hour"))
            .agg(F.count("*").alias("line_count"),
                 F.count_distinct("ticket_number").alias("ticket_count"),
                 F.sum(line_revenue()).alias("revenue")))


def article_name_variants(lines: DataFrame) -> DataFrame:
    """Raw article names whose case- and space-insensitive key has several spellings."""
    return name_variants(lines, "article", upper_key("article"), "article_key", "line_count")


def article_price_history(lines: DataFrame) -> DataFrame:
    """Every distinct unit price of each article with first and last sale time."""
    return (lines.where(F.col("unit_price").isNotNull())
            .groupBy("article", "unit_price")
            .agg(F.min("sale_datetime").alias("first_sale"),
                 F.max("sale_datetime").alias("last_sale"),
                 F.count("*").alias("line_count")))


def late_line_report(lines: DataFrame, late_hours: float = 48.0,
                     very_late_hours: float = 14 * 24.0) -> DataFrame:
    """Per sale day: lines, lines arriving more than 48 hours and 14 days late, worst delay.

    The delay is ``received_at - sale_datetime`` in hours; negative delays
    count as not late.  Sizes the lateness allowance of the streaming job.
    """
    delay = hours_between("received_at", "sale_datetime")
    return (lines.groupBy(F.to_date("sale_datetime").alias("sale_day"))
            .agg(F.count("*").alias("line_count"),
                 F.count_if(delay > late_hours).alias("late_lines"),
                 F.count_if(delay > very_late_hours).alias("very_late_lines"),
                 F.max(delay).alias("max_delay_hours")))


def line_checks(lines: DataFrame) -> DataFrame:
    """Every failed check of every line: missing article, quantity or price,
    a sale date that disagrees with the sale time, and surplus replays.

    One pass for the per-line checks; replays need one aggregation over all
    columns (identical rows), after which each group of n copies emits n - 1
    rows with ``sequence``.  Grouping is partial map-side, so many copies of
    one line ship as one row per task.
    """
    blank_article = F.col("article").isNull() | (trim_spaces(F.col("article")) == "")
    mismatch = (F.col("sale_date").isNull()
                | (F.col("sale_date") != F.to_date("sale_datetime")))
    checks = F.array(
        F.struct(F.lit("missing_article").alias("reason"), blank_article.alias("failed")),
        F.struct(F.lit("missing_quantity").alias("reason"),
                 F.col("quantity").isNull().alias("failed")),
        F.struct(F.lit("missing_price").alias("reason"),
                 F.col("unit_price").isNull().alias("failed")),
        F.struct(F.lit("date_mismatch").alias("reason"),
                 F.coalesce(mismatch, F.lit(True)).alias("failed")))
    per_line = (lines.select("ticket_number", "line_no", "received_at",
                             F.inline(F.filter(checks, lambda c: c.getField("failed"))))
                .select("ticket_number", "line_no", "received_at", "reason"))
    copies = lines.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("_copies"))
    replays = (copies.where(F.col("_copies") > 1)
               .select("ticket_number", "line_no", "received_at",
                       F.explode(F.sequence(F.lit(2), F.col("_copies").cast("int"))).alias("_k"))
               .select("ticket_number", "line_no", "received_at",
                       F.lit("replay").alias("reason")))
    return per_line.unionByName(replays)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without missing values or a date mismatch (replays are left to the merge)."""
    ok = (F.col("article").isNotNull() & (trim_spaces(F.col("article")) != "")
          & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
          & F.col("sale_date").isNotNull()
          & (F.col("sale_date") == F.to_date("sale_datetime")))
    return lines.where(ok)


def latest_line_versions(lines: DataFrame) -> DataFrame:
    """The latest version of every (ticket_number, line_no).

    Latest is the greatest ``received_at``; ties go to the greatest quantity,
    then unit_price, then article (binary order), NULL lowest in each, then the
    remaining columns.  ``max(struct(...))`` is an ordinary aggregate, merged
    map-side, so the merge is one shuffle of at most one row per key and task,
    and it is idempotent: merging the same lines again changes nothing.
    """
    order = ["received_at", "quantity", "unit_price", "article", "sale_datetime", "sale_date"]
    latest = F.max(F.struct(*order)).alias("_v")
    return (lines.groupBy("ticket_number", "line_no").agg(latest)
            .select("ticket_number", "line_no", *[F.col(f"_v.{c}").alias(c) for c in order])
            .select(*LINE_COLUMNS))


def distinct_tickets_per_month_approx(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct tickets per month from fixed-size HyperLogLog++ sketches."""
    return (lines.groupBy(F.year("sale_datetime").alias("sale_year"),
                          F.month("sale_datetime").alias("sale_month"))
            .agg(F.approx_count_distinct("ticket_number", rsd).alias("approx_tickets")))


def ticket_size_quantiles_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per ticket, per month.

    A ticket belongs to the month of its earliest sale time.  Tickets are
    sized with one partial aggregation; the quantile sketches have bounded
    size per month.
    """
    sizes = (lines.groupBy("ticket_number")
             .agg(F.count("*").alias("_size"), F.min("sale_datetime").alias("_first")))
    q = F.percentile_approx("_size", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy(F.year("_first").alias("sale_year"),
                          F.month("_first").alias("sale_month"))
            .agg(F.count("*").alias("ticket_count"), q.alias("_q"))
            .select("sale_year", "sale_month", "ticket_count",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def heavy_hitter_articles(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Articles holding at least ``share`` of all units sold (positive quantities).

    Per-article sums are exact and merge map-side (memory per task is bounded
    by the hash aggregate, which spills); the grand total is a scalar
    subquery, so no data passes through the driver.  The comparison is done
    in integers: ``q(a) * 10^k >= Q * round(share * 10^k)``.
    """
    sold = lines.where(F.col("article").isNotNull() & (F.col("quantity") > 0))
    per_article = sold.groupBy("article").agg(F.sum("quantity").alias("est_quantity"))
    total = sold.agg(F.sum("quantity")).scalar()
    scale = 10 ** 6
    part = int(round(share * scale))
    keep = (F.col("est_quantity").cast("decimal(38,0)") * F.lit(scale)
            >= total.cast("decimal(38,0)") * F.lit(part))
    return per_article.where(keep).select("article", "est_quantity")


# Revenue bands in euros for ticket value reports: lower bounds, ascending.
TICKET_VALUE_BANDS = [0, 5, 10, 20, 50, 100]


def ticket_value_bands(lines: DataFrame, bands: list[int] | None = None) -> DataFrame:
    """Tickets per month by revenue band (band = greatest lower bound not above the
    ticket's revenue; negative or NULL revenue is its own band, NULL).

    Built on :func:`ticket_totals`, so the only shuffle is the per-ticket
    aggregation; the band is a column expression.
    """
    bounds = sorted(bands or TICKET_VALUE_BANDS)
    totals = ticket_totals(lines)
    band = F.lit(None).cast("int")
    for b in bounds:
        band = F.when(F.col("revenue") >= F.lit(b), F.lit(b)).otherwise(band)
    return (totals.groupBy(F.year("sale_datetime").alias("sale_year"),
                           F.month("sale_datetime").alias("sale_month"),
                           band.alias("band_from"))
            .agg(F.count("*").alias("tickets"), F.sum("revenue").alias("revenue")))


def article_price_change_effect(lines: DataFrame, window_days: int = 28) -> DataFrame:
    """Units sold per day in the ``window_days`` before and after each price change.

    An article's price on a day is its most charged positive unit price that
    day (ties to the higher price); a change is a selling day whose price
    differs from the article's previous selling day.  Days without sales
    count as zero units, so each side is total units / ``window_days``.

    The day-level table has at most one row per article and calendar day, so
    the per-article window over it and the article-keyed range join between
    changes and days stay bounded however many lines an article has.
    """
    sold = lines.where(F.col("article").isNotNull() & (F.col("unit_price") > 0)
                       & F.col("sale_date").isNotNull())
    per_price = (sold.groupBy("article", "sale_date", "unit_price")
                 .agg(F.count("*").alias("_lines")))
    daily_price = (per_price.groupBy("article", "sale_date")
                   .agg(F.max(F.struct("_lines", "unit_price")).getField("unit_price")
                        .alias("price")))
    previous = Window.partitionBy("article").orderBy("sale_date")
    changes = (daily_price.withColumn("old_price", F.lag("price").over(previous))
               .where(F.col("old_price") != F.col("price"))
               .select("article", F.col("sale_date").alias("change_date"), "old_price",
                       F.col("price").alias("new_price")))
    units = (lines.where(F.col("article").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy(F.col("article").alias("_a"), F.col("sale_date").alias("_d"))
             .agg(F.sum("quantity").alias("_units")))
    span = F.datediff(F.col("_d"), F.col("change_date"))
    near = changes.join(units, (F.col("article") == F.col("_a"))
                        & (F.abs(span) <= window_days) & (span != 0))
    before = F.sum(F.when(span < 0, F.col("_units"))).cast("double") / window_days
    after = F.sum(F.when(span > 0, F.col("_units"))).cast("double") / window_days
    effect = (near.groupBy("article", "change_date", "old_price", "new_price")
              .agg(F.coalesce(before, F.lit(0.0)).alias("units_per_day_before"),
                   F.coalesce(after, F.lit(0.0)).alias("units_per_day_after")))
    result = changes.join(effect, ["article", "change_date", "old_price", "new_price"], "left")
    return result.select(
        "article", "change_date", "old_price", "new_price",
        F.coalesce("units_per_day_before", F.lit(0.0)).alias("units_per_day_before"),
        F.coalesce("units_per_day_after", F.lit(0.0)).alias("units_per_day_after"),
        F.when(F.coalesce("units_per_day_before", F.lit(0.0)) != 0,
               (F.coalesce("units_per_day_after", F.lit(0.0)) - F.col("units_per_day_before"))
               / F.col("units_per_day_before") * 100.0).alias("units_change_pct"))


def revenue_change_drivers(lines: DataFrame, prior_year: int, year: int) -> DataFrame:
    """Each article's revenue change between two years, split into volume, price and assortment.

    The volume effect values the change in quantity at the prior mean price, the price effect is the
    rest.  An article without a positive quantity in both years changes the assortment instead.
    """
    ts = F.col("sale_datetime")
    priced = lines.filter(in_year(ts, prior_year) | in_year(ts, year)).filter(
        "quantity IS NOT NULL AND unit_price IS NOT NULL")

    def total(value, of_year):
        summed = F.sum(F.when(in_year(ts, of_year), value))
        return F.coalesce(summed, F.lit(0))

    sums = priced.groupBy("article").agg(
        total(F.col("quantity"), prior_year).alias("prior_quantity"), total(F.col("quantity"), year).alias("quantity"),
        total(line_revenue(), prior_year).cast("decimal(33,2)").alias("prior_revenue"),
        total(line_revenue(), year).cast("decimal(33,2)").alias("revenue"))
    in_both = F.expr("prior_quantity > 0 AND quantity > 0")
    more = (F.col("quantity") - F.col("prior_quantity")).cast("decimal(20,0)")
    volume = exact_ratio(more * F.col("prior_revenue"), F.col("prior_quantity"), 2)
    none = F.lit(0).cast("decimal(38,2)")
    return (sums.withColumn("revenue_change", F.expr("CAST(revenue - prior_revenue AS DECIMAL(38,2))"))
            .withColumn("volume_effect", F.when(in_both, volume).otherwise(none))
            .withColumn("price_effect", F.when(
                in_both, F.expr("CAST(revenue_change - volume_effect AS DECIMAL(38,2))")).otherwise(none))
            .withColumn("assortment_effect", F.when(in_both, none).otherwise(F.col("revenue_change"))))


def upload_profile_history(spark: SparkSession, uploads: DataFrame, folder: str,
                           earlier: str | None = None) -> DataFrame:
    """Column profiles by month of receipt: each month alone, and all uploads until its end.

    Stores one summary per month and column in ``folder``.  Naming the folder
    of an earlier run continues it without reading its lines again; uploads of
    a month already summarised are added to that month.
    """
    found = column_summaries.summarise(uploads.select(*LINE_COLUMNS), F.trunc("received_at", "month"))
    if earlier:
        found = column_summaries.merge(found.unionByName(spark.read.parquet(earlier)))
    found.write.parquet(folder)
    return column_summaries.profiles(spark.read.parquet(folder)).withColumnRenamed("load", "load_month")
