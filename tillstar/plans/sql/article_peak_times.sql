-- The three busiest minutes of the day for articles matching 'TRADITIONAL BAGUETTE'.
WITH slots AS (
    SELECT article,
           hour(sale_datetime)::INTEGER AS sale_hour,
           minute(sale_datetime)::INTEGER AS sale_minute,
           sum(quantity)::BIGINT AS total_sale
    FROM bakery_lines
    WHERE article LIKE 'TRADITIONAL BAGUETTE'
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY article
                            ORDER BY total_sale DESC NULLS FIRST))::INTEGER AS sales_rank
    FROM slots
)
SELECT * FROM ranked WHERE sales_rank <= 3
