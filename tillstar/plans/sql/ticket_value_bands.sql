-- Tickets per month by revenue band (lower bounds 0, 5, 10, 20, 50, 100 euros).
WITH t AS (
    SELECT ticket_number, min(sale_datetime) AS sale_datetime,
           sum(quantity * unit_price)::DECIMAL(33,2) AS revenue
    FROM bakery_lines GROUP BY ticket_number
)
SELECT year(sale_datetime)::INTEGER AS sale_year, month(sale_datetime)::INTEGER AS sale_month,
       (CASE WHEN revenue >= 100 THEN 100 WHEN revenue >= 50 THEN 50 WHEN revenue >= 20 THEN 20
             WHEN revenue >= 10 THEN 10 WHEN revenue >= 5 THEN 5 WHEN revenue >= 0 THEN 0 END)::INTEGER AS band_from,
       count(*)::BIGINT AS tickets, sum(revenue)::DECIMAL(38,2) AS revenue
FROM t GROUP BY ALL
