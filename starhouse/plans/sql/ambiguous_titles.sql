-- Scraped titles carried by several raw EANs, with their ordered lines.
WITH t AS (
    SELECT rebuy_title AS title, CAST(count(DISTINCT rebuy_ean) AS BIGINT) AS ean_count,
           CAST(count(DISTINCT right(rebuy_ean, 13)) AS BIGINT) AS book_count
    FROM scraped_books GROUP BY 1 HAVING count(DISTINCT rebuy_ean) >= 2
)
SELECT t.title, t.ean_count, t.book_count,
       CAST((SELECT count(*) FROM ordered_books AS l WHERE l.Titel = t.title) AS BIGINT) AS ordered_lines
FROM t
