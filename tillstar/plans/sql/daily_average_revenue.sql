-- Exact mean line revenue per day of August 2022, rounded half away from zero to 6 places.
WITH daily AS (
    SELECT year(sale_datetime)::INTEGER AS sale_year,
           month(sale_datetime)::INTEGER AS sale_month,
           day(sale_datetime)::INTEGER AS sale_day,
           (sum(quantity * unit_price) * 100)::HUGEINT AS n,
           (count(quantity * unit_price) * 100)::HUGEINT AS d
    FROM bakery_lines
    WHERE year(sale_datetime) = 2022 AND month(sale_datetime) = 8
    GROUP BY ALL
)
SELECT sale_year, sale_month, sale_day,
       CASE WHEN d <> 0 THEN
           (sign(n) * sign(d) * ((2 * abs(n) * 1000000 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0)
           / 1000000::DECIMAL(38,0)
       END::DECIMAL(38,6) AS average_sales_revenue
FROM daily
