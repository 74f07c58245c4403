"""Sales reports over till lines.

Every report takes the ticket-line table (``bakery_lines`` schema) and returns
a DataFrame.  Lines count as stored: replays and corrections count again unless
a report says otherwise.  Articles are compared as exact text, and a NULL
article is a group of its own.  Revenue of a line is ``quantity * unit_price``
and is NULL when either side is NULL.

Calendar filters are half-open timestamp ranges so they reach the Parquet
scan; grouping keys are derived after the filter.

Reports that look at nothing finer than an article and a day also take the
much smaller :func:`article_days` roll-up in place of the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import in_month, in_year, iso_week, weekday_sunday0
from tillstar.functions.money import exact_ratio, line_revenue
from tillstar.operators.ranking import exactly_ranked, top_ranked


REVENUE_TYPE = "decimal(33,2)"


def _year_month(ts: str = "sale_datetime"):
    return [F.year(ts).alias("sale_year"), F.month(ts).alias("sale_month")]


def article_days(lines: DataFrame) -> DataFrame:
    """Quantity, revenue and price bounds of every article and day.

    ``sale_datetime`` becomes the start of the day.  ``sale_date`` stays apart
    from it, because a line may carry a date that differs.
    """
    price = F.when(F.col("unit_price") != 0, F.col("unit_price"))
    return (lines.groupBy("article", F.to_date("sale_datetime").cast("timestamp_ntz").alias("sale_datetime"),
                          "sale_date")
            .agg(F.sum("quantity").alias("quantity"), F.sum(line_revenue()).alias("revenue"),
                 F.count(line_revenue()).alias("revenue_lines"),
                 F.max(price).alias("highest_unit_price"), F.min(price).alias("lowest_unit_price")))


def _revenue(lines: DataFrame):
    """Total revenue of lines or of their roll-up, in the same type."""
    if "revenue" in lines.columns:
        return F.sum("revenue").cast(REVENUE_TYPE)
    return F.sum(line_revenue()).cast(REVENUE_TYPE)


def article_price_range(lines: DataFrame) -> DataFrame:
    """Highest and lowest non-zero unit price of every article.

    Lines with a zero or NULL price drop out; negative prices stay.  An
    article whose lines all have zero or NULL price is absent.
    """
    if "highest_unit_price" in lines.columns:
        priced, high, low = lines.where("highest_unit_price IS NOT NULL"), "highest_unit_price", "lowest_unit_price"
    else:
        priced, high, low = lines.where(F.col("unit_price") != 0), "unit_price", "unit_price"
    return (priced.groupBy("article")
            .agg(F.max(high).alias("highest_unit_price"), F.min(low).alias("lowest_unit_price"))
            .orderBy(F.col("article").asc_nulls_last()))


def nth_best_seller(lines: DataFrame, n: int = 2) -> DataFrame:
    """Articles whose total quantity has competition rank exactly ``n``.

    A tie ahead of ``n`` leaves no rows; a tie at ``n`` gives several.  A NULL
    total (every quantity NULL) ranks ahead of every number.
    """
    totals = lines.groupBy("article").agg(F.sum("quantity").alias("total_volume"))
    return exactly_ranked(totals, [], "total_volume", n).select("article", "total_volume")


def monthly_top_articles(lines: DataFrame, year: int = 2022, k: int = 3) -> DataFrame:
    """Top ``k`` articles by quantity in each month of ``year``, with their revenue."""
    monthly = (lines.where(in_year("sale_datetime", year))
               .groupBy("article", *_year_month())
               .agg(F.sum("quantity").alias("monthly_quantity"),
                    _revenue(lines).alias("monthly_sales")))
    return top_ranked(monthly, ["sale_year", "sale_month"], "monthly_quantity", k,
                      name="sales_rank")


def large_tickets(lines: DataFrame, year: int = 2022, month: int = 8,
                  min_lines: int = 5) -> DataFrame:
    """Tickets of one month with at least ``min_lines`` lines naming an article.

    Repeated articles count again; quantity is ignored.
    """
    return (lines.where(in_month("sale_datetime", year, month))
            .groupBy("ticket_number", *_year_month())
            .agg(F.count("article").alias("number_of_article"))
            .where(F.col("number_of_article") >= min_lines))


def daily_average_revenue(lines: DataFrame, year: int = 2022, month: int = 8) -> DataFrame:
    """Mean revenue per line for each day of one month, rounded to 6 places.

    Lines with NULL revenue are left out of the divisor; a day with none has
    a NULL mean.  The mean is computed exactly from the decimal sum and count.
    """
    counted = F.sum("revenue_lines") if "revenue_lines" in lines.columns else F.count(line_revenue())
    daily = (lines.where(in_month("sale_datetime", year, month))
             .groupBy(*_year_month(), F.dayofmonth("sale_datetime").alias("sale_day"))
             .agg(_revenue(lines).alias("_total"), counted.alias("_lines")))
    return daily.select("sale_year", "sale_month", "sale_day",
                        exact_ratio(F.col("_total"), F.col("_lines"), 6)
                        .alias("average_sales_revenue"))


def best_weekday_per_week(lines: DataFrame) -> DataFrame:
    """Highest-revenue weekday in each (calendar year, month, ISO week); ties kept.

    The ISO week number is paired with the calendar year, so 2022-01-01 is
    year 2022, week 52, and a week spanning two months has a winner in each.
    ``sale_day`` is 0 for Sunday through 6 for Saturday.
    """
    weekly = (lines.groupBy(*_year_month(),
                            iso_week("sale_datetime").alias("sale_week"),
                            weekday_sunday0("sale_datetime").alias("sale_day"))
              .agg(_revenue(lines).alias("sales_revenue")))
    best = exactly_ranked(weekly, ["sale_year", "sale_month", "sale_week"],
                          "sales_revenue", 1)
    return (best.select("sale_year", "sale_month", "sale_week", "sale_day", "sales_revenue")
            .orderBy("sale_year", "sale_month", "sale_week", "sale_day"))


def article_peak_times(lines: DataFrame, pattern: str = "TRADITIONAL BAGUETTE",
                       k: int = 3) -> DataFrame:
    """For articles matching a case-sensitive LIKE pattern, the ``k`` busiest minutes.

    Quantities are pooled over all dates by (hour, minute) of the sale.
    """
    slots = (lines.where(F.col("article").like(pattern))
             .groupBy("article", F.hour("sale_datetime").alias("sale_hour"),
                      F.minute("sale_datetime").alias("sale_minute"))
             .agg(F.sum("quantity").alias("total_sale")))
    return top_ranked(slots, ["article"], "total_sale", k, name="sales_rank")


def monthly_lowest_articles(lines: DataFrame) -> DataFrame:
    """Lowest-revenue articles of every month over all years; ties kept.

    Zero and negative totals qualify.  A NULL revenue ranks after every
    number, so it is lowest only when nothing else sold that month.
    """
    monthly = (lines.groupBy("article", *_year_month())
               .agg(_revenue(lines).alias("sales_revenue")))
    lowest = exactly_ranked(monthly, ["sale_year", "sale_month"], "sales_revenue", 1,
                            descending=False)
    return lowest.select("article", "sale_year", "sale_month", "sales_revenue")


def article_revenue_share(lines: DataFrame, start: dt.date = dt.date(2022, 1, 1),
                          end: dt.date = dt.date(2022, 1, 31)) -> DataFrame:
    """Each article's percentage of the revenue of ``sale_date`` in ``[start, end]``.

    Rounded once, half away from zero, to 2 places from exact decimals.  The
    period total is an uncorrelated scalar subquery over the same filtered
    lines, evaluated once.
    """
    kept = lines.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
    per_article = kept.groupBy("article").agg(_revenue(lines).alias("_revenue"))
    total = kept.agg(_revenue(lines)).scalar()
    return per_article.select(
        "article",
        exact_ratio(F.col("_revenue"), total, 2, multiplier=100)
        .alias("percentage_of_sales_revenue"))


def monthly_order_rate(lines: DataFrame, article: str = "BANETTE",
                       year: int = 2022) -> DataFrame:
    """Monthly share of one article's quantity in all quantity sold, to 4 places.

    One pass with conditional sums instead of two aggregates and a join.  A
    month is kept when it has a line naming the article, even if those
    quantities are NULL or sum to zero.
    """
    match = F.col("article") == F.lit(article)
    monthly = (lines.where(in_year("sale_datetime", year))
               .groupBy(*_year_month())
               .agg(F.sum(F.when(match, F.col("quantity"))).alias("banette_volume"),
                    F.sum("quantity").alias("total_volume"),
                    F.count_if(match).alias("_matches"))
               .where(F.col("_matches") > 0))
    return (monthly.select("sale_year", "sale_month", "banette_volume", "total_volume",
                           exact_ratio(F.col("banette_volume"), F.col("total_volume"), 4)
                           .alias("order_rate"))
            .orderBy("sale_year", "sale_month"))
