WITH won AS (
  SELECT customer_id, conversion_id, conversion_date, conversion_channel
  FROM conversion_facts JOIN customer_dim ON fk_customer = sk_customer
), paid AS (
  SELECT customer_id, order_number, order_date, price_paid
  FROM (SELECT DISTINCT * FROM order_facts) JOIN customer_dim ON fk_customer = sk_customer
), months AS (
  SELECT customer_id, min(conversion_date) AS first_date,
         unnest(generate_series(date_trunc('month', min(conversion_date)), TIMESTAMP '2022-06-01', INTERVAL 1 MONTH)) AS month
  FROM won GROUP BY customer_id
), snapshots AS (
  SELECT customer_id, last_day(month)::date AS day FROM months WHERE last_day(month) <= DATE '2022-06-30'
), conversions AS (
  SELECT s.customer_id, s.day, count(*) AS n, arg_max(w, (w.conversion_date, w.conversion_id)) AS latest
  FROM snapshots s JOIN won w ON w.customer_id = s.customer_id AND w.conversion_date <= s.day GROUP BY ALL
), orders AS (
  SELECT s.customer_id, s.day, max(order_date) FILTER (order_date <= s.day) AS last_order,
         count(DISTINCT order_number) FILTER (order_date BETWEEN s.day - 90 AND s.day) AS orders_91,
         sum(price_paid) FILTER (order_date BETWEEN s.day - 90 AND s.day) AS paid_91,
         sum(price_paid) FILTER (order_date <= s.day) AS paid_total,
         sum(price_paid) FILTER (order_date BETWEEN s.day + 1 AND s.day + 91) AS paid_next
  FROM snapshots s LEFT JOIN paid p ON p.customer_id = s.customer_id GROUP BY ALL
)
SELECT c.customer_id, c.day AS snapshot_date, n AS conversions, c.day - latest.conversion_date AS days_since_conversion,
       latest.conversion_channel AS last_channel, c.day - last_order AS days_since_order, orders_91,
       coalesce(paid_91, 0) AS paid_91, coalesce(paid_total, 0) AS paid_total,
       CASE WHEN c.day + 91 <= DATE '2022-06-30' THEN coalesce(paid_next, 0) END AS paid_next_91
FROM conversions c JOIN orders o ON c.customer_id = o.customer_id AND c.day = o.day
