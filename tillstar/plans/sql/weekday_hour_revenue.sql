-- Revenue, lines and tickets by weekday (Sunday = 0) and hour.
SELECT dayofweek(sale_datetime)::INTEGER AS sale_day, hour(sale_datetime)::INTEGER AS sale_hour,
       count(*)::BIGINT AS line_count, count(DISTINCT ticket_number)::BIGINT AS ticket_count,
       sum(quantity * unit_price)::DECIMAL(33,2) AS revenue
FROM bakery_lines GROUP BY ALL
