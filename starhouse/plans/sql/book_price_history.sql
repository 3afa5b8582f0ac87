-- Validity intervals of each book's ask: one row per run of equal asks.
WITH obs AS ({observations}),
seq AS (
    SELECT book, time, ask, bid,
           CASE WHEN lag(ask) OVER w IS NULL OR lag(ask) OVER w <> ask THEN 1 ELSE 0 END AS starts
    FROM obs WHERE ask IS NOT NULL
    WINDOW w AS (PARTITION BY book ORDER BY time, ask, bid NULLS LAST)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY book ORDER BY time, ask, bid NULLS LAST ROWS UNBOUNDED PRECEDING) AS run
    FROM seq
),
grouped AS (
    SELECT book, run, min(ask) AS ask, min(time) AS valid_from, CAST(count(*) AS BIGINT) AS observations
    FROM runs GROUP BY book, run
)
SELECT book AS book_ean, valid_from,
       lead(valid_from) OVER (PARTITION BY book ORDER BY run) AS valid_to, ask, observations,
       lead(valid_from) OVER (PARTITION BY book ORDER BY run) IS NULL AS is_current
FROM grouped
