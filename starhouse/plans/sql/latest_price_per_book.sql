-- Each book's last observation and last observation with an offer.
WITH obs AS ({observations}),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY book ORDER BY time DESC, ask DESC NULLS FIRST, bid DESC NULLS FIRST) AS rn
    FROM obs
),
offers AS (
    SELECT *, row_number() OVER (PARTITION BY book ORDER BY time DESC, ask DESC NULLS FIRST, bid DESC) AS rn
    FROM obs WHERE bid IS NOT NULL
)
SELECT o.book AS book_ean, o.time AS last_seen, o.ask, o.bid, f.time AS last_offer_at, f.bid AS last_offer
FROM ordered AS o LEFT JOIN offers AS f ON f.book = o.book AND f.rn = 1
WHERE o.rn = 1
