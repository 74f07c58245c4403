-- Tickets of August 2022 with at least five lines naming an article.
SELECT ticket_number,
       year(sale_datetime)::INTEGER AS sale_year,
       month(sale_datetime)::INTEGER AS sale_month,
       count(article)::BIGINT AS number_of_article
FROM bakery_lines
WHERE year(sale_datetime) = 2022 AND month(sale_datetime) = 8
GROUP BY ALL
HAVING count(article) >= 5
