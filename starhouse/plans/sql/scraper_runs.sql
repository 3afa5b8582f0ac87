-- Scraper runs separated by at least 30 minutes without a scrape.
WITH rows AS (SELECT CAST("timestamp" AS TIMESTAMP) AS t, right(rebuy_ean, 13) AS book FROM scraped_books),
times AS (SELECT DISTINCT t FROM rows),
seq AS (
    SELECT t, CASE WHEN lag(t) OVER (ORDER BY t) IS NULL OR t - lag(t) OVER (ORDER BY t) >= INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM times
),
runs AS (SELECT t, sum(starts) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS run_no FROM seq)
SELECT CAST(r.run_no AS BIGINT) AS run_no, min(r.t) AS run_start, max(r.t) AS run_end,
       CAST(count(*) AS BIGINT) AS scrapes, CAST(count(DISTINCT w.book) AS BIGINT) AS books
FROM runs AS r JOIN rows AS w ON w.t = r.t GROUP BY r.run_no
