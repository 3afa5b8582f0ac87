-- Price facts with spread and flag recomputed at threshold 3.00 beside the copies.
WITH facts AS ({fact_scraped_books})
SELECT scraped_timestamp, book_ean, rebuy_price, momox_price, spread, is_arbitrage,
       CAST(momox_price - rebuy_price AS DECIMAL(18, 6)) AS spread_calc,
       CAST(coalesce(momox_price - rebuy_price >= 3.00, false) AS INTEGER) AS flag_calc
FROM facts
