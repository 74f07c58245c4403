-- Each article's percentage of January 2022 revenue (by sale_date), exact, to 2 places.
WITH kept AS (
    SELECT * FROM bakery_lines
    WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
), per_article AS (
    SELECT article, (sum(quantity * unit_price) * 100)::HUGEINT AS n
    FROM kept GROUP BY article
), total AS (
    SELECT (sum(quantity * unit_price) * 100)::HUGEINT AS d FROM kept
)
SELECT article,
       CASE WHEN d <> 0 THEN
           (sign(n) * sign(d) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))))::DECIMAL(38,0)
           / 100::DECIMAL(38,0)
       END::DECIMAL(38,2) AS percentage_of_sales_revenue
FROM per_article, total
