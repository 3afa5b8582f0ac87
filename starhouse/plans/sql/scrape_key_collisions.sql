-- Scrape instants carried by several distinct raw rows.
WITH per_time AS (
    SELECT CAST("timestamp" AS TIMESTAMP) AS scraped_timestamp, CAST(count(*) AS BIGINT) AS raw_rows,
           CAST(count(DISTINCT scraped_books) AS BIGINT) AS distinct_rows,
           CAST(count(DISTINCT right(rebuy_ean, 13)) AS BIGINT) AS distinct_books
    FROM scraped_books GROUP BY 1
)
SELECT scraped_timestamp, raw_rows, distinct_rows, distinct_books, distinct_books - 1 AS lost_books
FROM per_time WHERE distinct_rows >= 2
