-- Scrape rows and distinct books per ISO weekday and hour.
SELECT CAST(isodow(CAST("timestamp" AS TIMESTAMP)) AS INTEGER) AS weekday,
       CAST(hour(CAST("timestamp" AS TIMESTAMP)) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS scrapes, CAST(count(DISTINCT right(rebuy_ean, 13)) AS BIGINT) AS books
FROM scraped_books GROUP BY 1, 2
