-- Distinct (time, book, ask, bid) observations of the scrape history.
SELECT DISTINCT
    CAST("timestamp" AS TIMESTAMP) AS time,
    right(rebuy_ean, 13) AS book,
    CAST(nullif(rebuy_price, '') AS DECIMAL(18, 6)) AS ask,
    CAST(nullif(momox_price, '') AS DECIMAL(18, 6)) AS bid
FROM scraped_books
