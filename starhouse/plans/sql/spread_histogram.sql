-- Distinct scrape rows with both prices, by year and one-euro spread bucket.
WITH rows AS (SELECT DISTINCT * FROM scraped_books WHERE rebuy_price <> '' AND momox_price <> '')
SELECT CAST(year(CAST("timestamp" AS TIMESTAMP)) AS INTEGER) AS year,
       CAST(floor(CAST(momox_price AS DECIMAL(18, 6)) - CAST(rebuy_price AS DECIMAL(18, 6))) AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS rows
FROM rows GROUP BY 1, 2
