-- Each dated sale of a known book with its last observation before the end of the order day.
WITH fact AS ({fact_rebuy_sales}), obs AS ({observations}),
sales AS (
    SELECT sales_id, right(book_ean, 13) AS book, order_date, sales_price FROM fact
    WHERE book_ean IS NOT NULL AND order_date IS NOT NULL
),
matched AS (
    SELECT s.*, o.time AS observed_at, o.ask, o.bid,
           row_number() OVER (PARTITION BY s.sales_id ORDER BY o.time DESC, o.ask DESC NULLS FIRST, o.bid DESC NULLS FIRST) AS rn
    FROM sales AS s LEFT JOIN obs AS o ON o.book = s.book AND o.time < s.order_date + INTERVAL 1 DAY
)
SELECT sales_id, book, order_date, sales_price, observed_at, ask, bid FROM matched WHERE rn = 1
