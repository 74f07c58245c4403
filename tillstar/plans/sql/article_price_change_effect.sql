-- Units per day in the 28 days before and after each change of an article's daily price.
WITH per_price AS (
    SELECT article, sale_date, unit_price, count(*) AS n
    FROM bakery_lines
    WHERE article IS NOT NULL AND unit_price > 0 AND sale_date IS NOT NULL
    GROUP BY ALL
), daily_price AS (
    SELECT article, sale_date, arg_max(unit_price, (n, unit_price)) AS price
    FROM per_price GROUP BY article, sale_date
), changes AS (
    SELECT article, change_date, old_price, new_price FROM (
        SELECT article, sale_date AS change_date,
               lag(price) OVER (PARTITION BY article ORDER BY sale_date) AS old_price,
               price AS new_price
        FROM daily_price)
    WHERE old_price <> new_price
), units AS (
    SELECT article, sale_date, sum(quantity) AS units
    FROM bakery_lines WHERE article IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT c.article, c.change_date, c.old_price, c.new_price,
           coalesce(sum(u.units) FILTER (WHERE u.sale_date < c.change_date), 0)::DOUBLE / 28 AS before,
           coalesce(sum(u.units) FILTER (WHERE u.sale_date > c.change_date), 0)::DOUBLE / 28 AS after
    FROM changes c LEFT JOIN units u
      ON u.article = c.article AND abs(datediff('day', c.change_date, u.sale_date)) <= 28
     AND u.sale_date <> c.change_date
    GROUP BY ALL
)
SELECT article, change_date, old_price, new_price, before AS units_per_day_before,
       after AS units_per_day_after,
       CASE WHEN before <> 0 THEN (after - before) / before * 100 END AS units_change_pct
FROM sides
