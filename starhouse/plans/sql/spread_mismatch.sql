-- Offers whose copied spread is missing or differs from momox_price - rebuy_price.
WITH rows AS (
    SELECT CAST("timestamp" AS TIMESTAMP) AS scraped_timestamp, right(rebuy_ean, 13) AS book_ean,
           CAST(rebuy_price AS DECIMAL(18, 6)) AS rebuy_price, CAST(momox_price AS DECIMAL(18, 6)) AS momox_price,
           CAST(nullif(spread, '') AS DECIMAL(18, 6)) AS spread,
           CAST(CAST(momox_price AS DECIMAL(18, 6)) - CAST(rebuy_price AS DECIMAL(18, 6)) AS DECIMAL(18, 6)) AS recomputed,
           CAST(abitrage AS INTEGER) AS flag
    FROM scraped_books WHERE rebuy_price <> '' AND momox_price <> ''
)
SELECT DISTINCT * FROM rows WHERE spread IS NULL OR spread <> recomputed
