-- Top three articles by quantity in each month of 2022, with revenue.
WITH monthly AS (
    SELECT article,
           year(sale_datetime)::INTEGER AS sale_year,
           month(sale_datetime)::INTEGER AS sale_month,
           sum(quantity)::BIGINT AS monthly_quantity,
           sum(quantity * unit_price)::DECIMAL(33,2) AS monthly_sales
    FROM bakery_lines
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY sale_year, sale_month
                            ORDER BY monthly_quantity DESC NULLS FIRST))::INTEGER AS sales_rank
    FROM monthly
)
SELECT * FROM ranked WHERE sales_rank <= 3 AND sale_year = 2022
