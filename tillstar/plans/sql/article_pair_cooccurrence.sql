-- Ordered article pairs on at least 0.2% of tickets with support, confidence and lift.
WITH b AS (SELECT DISTINCT ticket_number, article FROM bakery_lines WHERE article IS NOT NULL),
n AS (SELECT count(DISTINCT ticket_number) AS total FROM b),
single AS (SELECT article, count(*) AS cnt FROM b GROUP BY article),
pair AS (
    SELECT x.article AS article_a, y.article AS article_b, count(*) AS pair_tickets
    FROM b x JOIN b y ON x.ticket_number = y.ticket_number AND x.article <> y.article
    GROUP BY 1, 2
)
SELECT p.article_a, p.article_b, p.pair_tickets::BIGINT AS pair_tickets,
       p.pair_tickets / n.total AS support, p.pair_tickets / sa.cnt AS confidence,
       p.pair_tickets * n.total / (sa.cnt * sb.cnt) AS lift
FROM pair p, n, single sa, single sb
WHERE sa.article = p.article_a AND sb.article = p.article_b AND p.pair_tickets * 1000 >= 2 * n.total
