-- Best-revenue weekday (Sunday = 0) per calendar year, month and ISO week; ties kept.
WITH weekly AS (
    SELECT year(sale_datetime)::INTEGER AS sale_year,
           month(sale_datetime)::INTEGER AS sale_month,
           weekofyear(sale_datetime)::INTEGER AS sale_week,
           dayofweek(sale_datetime)::INTEGER AS sale_day,
           sum(quantity * unit_price)::DECIMAL(33,2) AS sales_revenue
    FROM bakery_lines
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY sale_year, sale_month, sale_week
                           ORDER BY sales_revenue DESC NULLS FIRST) AS r
    FROM weekly
)
SELECT sale_year, sale_month, sale_week, sale_day, sales_revenue
FROM ranked WHERE r = 1
ORDER BY sale_year, sale_month, sale_week, sale_day
