-- Per book and day: observations, ask range and mean, offers, best bid and spread.
WITH obs AS ({observations})
SELECT book AS book_ean, CAST(time AS DATE) AS scrape_date, CAST(count(*) AS BIGINT) AS observations,
       min(ask) AS min_ask, max(ask) AS max_ask, CAST(avg(ask) AS DOUBLE) AS avg_ask,
       CAST(count(bid) AS BIGINT) AS offers, max(bid) AS max_bid, CAST(max(bid - ask) AS DECIMAL(18, 6)) AS max_spread
FROM obs GROUP BY 1, 2
