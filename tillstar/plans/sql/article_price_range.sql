-- Highest and lowest non-zero unit price of every article.
SELECT article,
       max(unit_price) AS highest_unit_price,
       min(unit_price) AS lowest_unit_price
FROM bakery_lines
WHERE unit_price <> 0
GROUP BY article
ORDER BY article NULLS LAST
