-- Articles with at least one percent of all positive units sold, with exact quantities.
WITH sold AS (SELECT article, quantity FROM bakery_lines WHERE article IS NOT NULL AND quantity > 0),
per_article AS (SELECT article, sum(quantity)::BIGINT AS est_quantity FROM sold GROUP BY article)
SELECT article, est_quantity FROM per_article
WHERE est_quantity * 100 >= (SELECT sum(quantity) FROM sold)
