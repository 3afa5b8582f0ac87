-- Per book and observed day: offers and mean bid over that day and the six before.
WITH obs AS ({observations}),
days AS (SELECT DISTINCT book, CAST(time AS DATE) AS d FROM obs)
SELECT d.book AS book_ean, d.d AS scrape_date, CAST(count(o.bid) AS BIGINT) AS offers_7d,
       CAST(avg(o.bid) AS DOUBLE) AS avg_bid_7d
FROM days AS d
LEFT JOIN obs AS o ON o.book = d.book AND CAST(o.time AS DATE) BETWEEN d.d - INTERVAL 6 DAY AND d.d
GROUP BY 1, 2
