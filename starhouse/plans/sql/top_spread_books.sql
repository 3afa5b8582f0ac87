-- The twenty books with the largest spread and when it was first reached.
WITH obs AS ({observations}),
spreads AS (SELECT book, time, bid - ask AS spread FROM obs WHERE bid IS NOT NULL AND ask IS NOT NULL),
best AS (
    SELECT book, max(spread) AS max_spread FROM spreads GROUP BY book
),
first_seen AS (
    SELECT b.book, b.max_spread, min(s.time) AS first_seen_at
    FROM best AS b JOIN spreads AS s ON s.book = b.book AND s.spread = b.max_spread GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY max_spread DESC, book) AS INTEGER) AS rank, book AS book_ean,
       CAST(max_spread AS DECIMAL(18, 6)) AS max_spread, first_seen_at
FROM first_seen ORDER BY max_spread DESC, book LIMIT 20
