-- Lowest-revenue articles of every month; NULL revenue ranks last.
WITH monthly AS (
    SELECT article,
           year(sale_datetime)::INTEGER AS sale_year,
           month(sale_datetime)::INTEGER AS sale_month,
           sum(quantity * unit_price)::DECIMAL(33,2) AS sales_revenue
    FROM bakery_lines
    GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY sale_year, sale_month
                           ORDER BY sales_revenue ASC NULLS LAST) AS r
    FROM monthly
)
SELECT article, sale_year, sale_month, sales_revenue FROM ranked WHERE r = 1
