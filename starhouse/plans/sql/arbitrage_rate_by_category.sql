-- Share of flagged price observations per book category and year.
WITH facts AS ({fact_scraped_books}), books AS ({dim_book})
SELECT b.categories, CAST(year(f.scraped_timestamp) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS scrapes,
       CAST(count(*) FILTER (WHERE f.is_arbitrage = 1) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE f.is_arbitrage = 1) AS DOUBLE) / count(*) AS rate
FROM facts AS f JOIN books AS b ON b.book_ean = right(f.book_ean, 13) GROUP BY 1, 2
