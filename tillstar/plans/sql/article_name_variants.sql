-- Raw article names whose trimmed, space-squashed, upper-cased key has several spellings.
WITH per_value AS (
    SELECT upper(regexp_replace(trim(article), '\s+', ' ', 'g')) AS article_key, article,
           count(*)::BIGINT AS line_count
    FROM bakery_lines WHERE article IS NOT NULL GROUP BY article
)
SELECT * FROM per_value
WHERE article_key IN (SELECT article_key FROM per_value GROUP BY 1 HAVING count(*) >= 2)
