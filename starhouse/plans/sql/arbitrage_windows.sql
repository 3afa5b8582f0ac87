-- Maximal runs of consecutive observations with bid - ask >= 3.00, per book.
WITH obs AS ({observations}),
flagged AS (
    SELECT *, coalesce(bid - ask >= 3.00, false) AS f FROM obs
),
seq AS (
    SELECT *, CASE WHEN f AND NOT coalesce(lag(f) OVER w, false) THEN 1 ELSE 0 END AS starts
    FROM flagged WINDOW w AS (PARTITION BY book ORDER BY time, ask NULLS LAST, bid NULLS LAST)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY book ORDER BY time, ask NULLS LAST, bid NULLS LAST ROWS UNBOUNDED PRECEDING) AS run
    FROM seq
)
SELECT book AS book_ean, min(time) AS window_start, max(time) AS window_end, CAST(count(*) AS BIGINT) AS observations,
       CAST(max(bid - ask) AS DECIMAL(18, 6)) AS max_spread
FROM runs WHERE f GROUP BY book, run
