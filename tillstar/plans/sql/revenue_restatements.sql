WITH closings AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)),
                                date_trunc('month', max(received_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH))::date AS closed_at
  FROM bakery_lines
), known AS (
  SELECT closed_at, date_trunc('month', sale_datetime)::date AS sale_month,
         coalesce(quantity * unit_price, 0) AS revenue,
         min(received_at) OVER (PARTITION BY closed_at, ticket_number, line_no) AS first_received,
         row_number() OVER (PARTITION BY closed_at, ticket_number, line_no
                            ORDER BY received_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                                     article DESC NULLS LAST, sale_datetime DESC) AS place
  FROM bakery_lines JOIN closings ON received_at < closed_at
), counted AS (
  SELECT * FROM known WHERE place = 1 AND closed_at > sale_month
), months AS (
  SELECT sale_month, closed_at, count(*) AS line_count, sum(revenue) AS revenue,
         lag(closed_at) OVER w AS previous, lag(sum(revenue)) OVER w AS previous_revenue
  FROM counted GROUP BY sale_month, closed_at
  WINDOW w AS (PARTITION BY sale_month ORDER BY closed_at)
), split AS (
  SELECT m.*, (SELECT coalesce(sum(c.revenue), 0) FROM counted c
               WHERE c.sale_month = m.sale_month AND c.closed_at = m.closed_at
                 AND (m.previous IS NULL OR c.first_received >= m.previous)) AS new_revenue
  FROM months m
)
SELECT sale_month, closed_at, line_count, revenue, new_revenue,
       coalesce(revenue - previous_revenue - new_revenue, 0) AS corrected_revenue
FROM split
