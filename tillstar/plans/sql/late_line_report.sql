-- Per sale day: lines, lines over 48 hours and 14 days late, and the largest delay in hours.
SELECT sale_datetime::DATE AS sale_day, count(*)::BIGINT AS line_count,
       count(*) FILTER (WHERE received_at - sale_datetime > INTERVAL 48 HOUR)::BIGINT AS late_lines,
       count(*) FILTER (WHERE received_at - sale_datetime > INTERVAL 14 DAY)::BIGINT AS very_late_lines,
       max(epoch_us(received_at) - epoch_us(sale_datetime))::DOUBLE / 3600000000.0 AS max_delay_hours
FROM bakery_lines GROUP BY 1
