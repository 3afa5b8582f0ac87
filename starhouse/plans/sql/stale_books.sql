-- Books whose last scrape is more than 30 days before the last scrape overall.
WITH last AS (
    SELECT right(rebuy_ean, 13) AS book, max(CAST("timestamp" AS TIMESTAMP)) AS last_scraped FROM scraped_books GROUP BY 1
),
tmax AS (SELECT max(last_scraped) AS t FROM last)
SELECT book AS book_ean, last_scraped,
       CAST(floor((epoch_us(t) - epoch_us(last_scraped)) / 86400000000.0) AS INTEGER) AS days_since
FROM last, tmax WHERE last_scraped < t - INTERVAL 30 DAY
