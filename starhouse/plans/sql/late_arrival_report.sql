-- Per scrape date: rows, rows landing after midnight two days later, largest delay in days.
WITH r AS (SELECT CAST(CAST("timestamp" AS TIMESTAMP) AS DATE) AS d, landed_at FROM scraped_books)
SELECT d AS scrape_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed_at > CAST(d + INTERVAL 2 DAY AS TIMESTAMP)) AS BIGINT) AS late_rows,
       CAST(max(CAST(landed_at AS DATE) - d) AS INTEGER) AS max_delay_days
FROM r GROUP BY d
