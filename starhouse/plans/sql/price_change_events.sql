-- Every change of a book's ask between consecutive observations with an ask.
WITH obs AS ({observations}),
seq AS (
    SELECT book, time, ask, lag(ask) OVER (PARTITION BY book ORDER BY time, ask, bid NULLS LAST) AS prev_ask
    FROM obs WHERE ask IS NOT NULL
)
SELECT book AS book_ean, time AS changed_at, prev_ask AS old_ask, ask AS new_ask
FROM seq WHERE prev_ask IS NOT NULL AND prev_ask <> ask
