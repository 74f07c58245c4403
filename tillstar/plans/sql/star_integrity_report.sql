-- Thirteen integrity checks of the star schema with their violation counts.
WITH seq AS (
    SELECT dd.year_week AS conversion_week,
           lead(dd.year_week) OVER (PARTITION BY cd.customer_id
                                    ORDER BY c.conversion_date, c.conversion_id) AS next_conversion_week
    FROM conversion_facts c
    JOIN customer_dim cd ON c.fk_customer = cd.sk_customer
    JOIN date_dim dd ON c.fk_conversion_date = dd.sk_date
), owners AS (
    SELECT o.order_number, cd.customer_id AS owner_id
    FROM order_facts o LEFT JOIN customer_dim cd ON o.fk_customer = cd.sk_customer
), conv AS (
    SELECT c.conversion_id, c.order_number, cd.customer_id
    FROM conversion_facts c LEFT JOIN customer_dim cd ON c.fk_customer = cd.sk_customer
)
SELECT 'duplicate_order_number' AS check_name,
       (SELECT count(*) FROM (SELECT order_number FROM order_facts GROUP BY 1 HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'order_unknown_customer', (SELECT count(*) FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM customer_dim cd WHERE cd.sk_customer = o.fk_customer))
UNION ALL SELECT 'order_unknown_date', (SELECT count(*) FROM order_facts o WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.sk_date = o.fk_order_date))
UNION ALL SELECT 'order_null_product', (SELECT count(*) FROM order_facts WHERE fk_product IS NULL)
UNION ALL SELECT 'order_unknown_product', (SELECT count(*) FROM order_facts o WHERE fk_product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.sk_product = o.fk_product))
UNION ALL SELECT 'order_paid_mismatch', (SELECT count(*) FROM order_facts WHERE price_paid IS NOT NULL AND price_paid <> unit_price - discount)
UNION ALL SELECT 'conversion_unknown_customer', (SELECT count(*) FROM conversion_facts c WHERE NOT EXISTS (SELECT 1 FROM customer_dim cd WHERE cd.sk_customer = c.fk_customer))
UNION ALL SELECT 'conversion_unknown_date', (SELECT count(*) FROM conversion_facts c WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.sk_date = c.fk_conversion_date))
UNION ALL SELECT 'conversion_unknown_order', (SELECT count(*) FROM conversion_facts c WHERE order_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_facts o WHERE o.order_number = c.order_number))
UNION ALL SELECT 'conversion_foreign_order', (SELECT count(*) FROM conv c
    WHERE EXISTS (SELECT 1 FROM owners w WHERE w.order_number = c.order_number)
      AND NOT EXISTS (SELECT 1 FROM owners w WHERE w.order_number = c.order_number AND w.owner_id = c.customer_id))
UNION ALL SELECT 'conversion_same_week', (SELECT count(*) FROM seq WHERE next_conversion_week = conversion_week)
UNION ALL SELECT 'date_missing_week', (SELECT count(*) FROM date_dim WHERE year_week IS NULL)
UNION ALL SELECT 'customer_multiple_versions', (SELECT count(*) FROM (SELECT customer_id FROM customer_dim GROUP BY 1 HAVING count(*) > 1))
