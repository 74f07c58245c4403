-- Daily lines, quantity and revenue per article counting each ticket line once,
-- as its earliest version arriving within 48 hours of the sale.
WITH on_time AS (
    SELECT * FROM bakery_lines WHERE received_at - sale_datetime <= INTERVAL 48 HOUR
), first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticket_number, line_no
                                     ORDER BY received_at, quantity NULLS FIRST,
                                              unit_price NULLS FIRST, article NULLS FIRST,
                                              sale_datetime, sale_date NULLS FIRST) AS r
        FROM on_time)
    WHERE r = 1
)
SELECT sale_datetime::DATE AS sale_day, article, count(*)::BIGINT AS line_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price)::DECIMAL(33,2) AS revenue
FROM first GROUP BY ALL
