-- Every failed check of every till line, one row per check.
SELECT ticket_number, line_no, received_at, 'missing_article' AS reason FROM bakery_lines
WHERE article IS NULL OR trim(article) = ''
UNION ALL
SELECT ticket_number, line_no, received_at, 'missing_quantity' FROM bakery_lines WHERE quantity IS NULL
UNION ALL
SELECT ticket_number, line_no, received_at, 'missing_price' FROM bakery_lines WHERE unit_price IS NULL
UNION ALL
SELECT ticket_number, line_no, received_at, 'date_mismatch' FROM bakery_lines
WHERE sale_date IS NULL OR sale_date <> sale_datetime::DATE
UNION ALL
SELECT ticket_number, line_no, received_at, 'replay' FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_number, line_no, sale_datetime, sale_date,
                                 article, quantity, unit_price, received_at) AS copy
    FROM bakery_lines) WHERE copy > 1
