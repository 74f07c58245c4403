-- One summary row per ticket.
SELECT ticket_number, min(sale_datetime) AS sale_datetime, count(*)::BIGINT AS line_count,
       count(DISTINCT article)::BIGINT AS article_count, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity * unit_price)::DECIMAL(33,2) AS revenue
FROM bakery_lines GROUP BY ticket_number
