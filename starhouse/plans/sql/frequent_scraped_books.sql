-- Books holding at least one percent of all scrape rows (exact counts).
WITH c AS (SELECT right(rebuy_ean, 13) AS book_ean, count(*) AS rows FROM scraped_books GROUP BY 1)
SELECT book_ean, CAST(rows AS BIGINT) AS rows FROM c WHERE rows >= 0.01 * (SELECT count(*) FROM scraped_books)
