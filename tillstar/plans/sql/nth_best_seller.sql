-- Articles whose total quantity ranks exactly second (NULL totals rank first).
WITH totals AS (
    SELECT article, sum(quantity)::BIGINT AS total_volume
    FROM bakery_lines
    GROUP BY article
), ranked AS (
    SELECT *, rank() OVER (ORDER BY total_volume DESC NULLS FIRST) AS r
    FROM totals
)
SELECT article, total_volume FROM ranked WHERE r = 2
