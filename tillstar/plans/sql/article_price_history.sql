-- Every distinct unit price of each article with first and last sale time.
SELECT article, unit_price, min(sale_datetime) AS first_sale, max(sale_datetime) AS last_sale,
       count(*)::BIGINT AS line_count
FROM bakery_lines WHERE unit_price IS NOT NULL GROUP BY ALL
