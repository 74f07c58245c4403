-- Monthly lines, quantity, revenue, refunds and free lines per article.
SELECT article, year(sale_datetime)::INTEGER AS sale_year, month(sale_datetime)::INTEGER AS sale_month,
       count(*)::BIGINT AS line_count, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price)::DECIMAL(33,2) AS revenue,
       count(*) FILTER (WHERE quantity < 0)::BIGINT AS refund_lines,
       count(*) FILTER (WHERE unit_price = 0)::BIGINT AS free_lines
FROM bakery_lines GROUP BY ALL
