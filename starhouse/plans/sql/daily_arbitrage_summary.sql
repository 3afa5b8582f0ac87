-- Daily counts of the price fact: scrapes, offers, copied and recomputed flags, mean spread, books.
WITH facts AS ({fact_scraped_books})
SELECT CAST(scraped_timestamp AS DATE) AS scrape_date, CAST(count(*) AS BIGINT) AS scrapes,
       CAST(count(momox_price) AS BIGINT) AS offers,
       CAST(count(*) FILTER (WHERE is_arbitrage = 1) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE momox_price - rebuy_price >= 3.00) AS BIGINT) AS flagged_calc,
       CAST(avg(spread) AS DOUBLE) AS avg_spread, CAST(count(DISTINCT right(book_ean, 13)) AS BIGINT) AS books
FROM facts GROUP BY 1
