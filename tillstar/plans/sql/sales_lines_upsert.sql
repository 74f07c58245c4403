-- The latest version of every ticket line.
SELECT ticket_number, line_no, sale_datetime, sale_date, article, quantity, unit_price, received_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_number, line_no
                                 ORDER BY received_at DESC, quantity DESC NULLS LAST,
                                          unit_price DESC NULLS LAST, article DESC NULLS LAST,
                                          sale_datetime DESC NULLS LAST, sale_date DESC NULLS LAST) AS r
    FROM bakery_lines)
WHERE r = 1
