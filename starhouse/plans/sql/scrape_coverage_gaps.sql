-- Consecutive distinct scrape times of a book more than seven days apart.
WITH times AS (SELECT DISTINCT right(rebuy_ean, 13) AS book, CAST("timestamp" AS TIMESTAMP) AS t FROM scraped_books),
seq AS (SELECT book, t, lag(t) OVER (PARTITION BY book ORDER BY t) AS prev FROM times)
SELECT book AS book_ean, prev AS gap_start, t AS gap_end,
       CAST(epoch_us(t) - epoch_us(prev) AS DOUBLE) / 3600000000.0 AS gap_hours
FROM seq WHERE prev IS NOT NULL AND t - prev > INTERVAL 7 DAY
