-- Orders with one distinct version per order number; conflicting numbers are left out.
WITH d AS (SELECT DISTINCT * FROM order_facts)
SELECT * FROM d
WHERE order_number IN (SELECT order_number FROM d GROUP BY order_number HAVING count(*) = 1)
