-- Type and completeness of every column of the ticket-line table.
SELECT position::INTEGER AS position, column_name, data_type, non_null_count::BIGINT AS non_null_count,
       row_count::BIGINT AS row_count FROM (
    SELECT 0 AS position, 'ticket_number' AS column_name, 'bigint' AS data_type, count(ticket_number) AS non_null_count, count(*) AS row_count FROM bakery_lines
    UNION ALL SELECT 1, 'line_no', 'int', count(line_no), count(*) FROM bakery_lines
    UNION ALL SELECT 2, 'sale_datetime', 'timestamp_ntz', count(sale_datetime), count(*) FROM bakery_lines
    UNION ALL SELECT 3, 'sale_date', 'date', count(sale_date), count(*) FROM bakery_lines
    UNION ALL SELECT 4, 'article', 'string', count(article), count(*) FROM bakery_lines
    UNION ALL SELECT 5, 'quantity', 'int', count(quantity), count(*) FROM bakery_lines
    UNION ALL SELECT 6, 'unit_price', 'decimal(12,2)', count(unit_price), count(*) FROM bakery_lines
    UNION ALL SELECT 7, 'received_at', 'timestamp_ntz', count(received_at), count(*) FROM bakery_lines
)
