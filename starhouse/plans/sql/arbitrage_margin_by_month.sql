-- Per order month: sales with and without an offer at purchase time, paid, offered, margin.
WITH fact AS ({fact_rebuy_sales}), obs AS ({observations}),
sales AS (
    SELECT sales_id, right(book_ean, 13) AS book, order_date, sales_price FROM fact
    WHERE book_ean IS NOT NULL AND order_date IS NOT NULL
),
matched AS (
    SELECT s.*, o.bid,
           row_number() OVER (PARTITION BY s.sales_id ORDER BY o.time DESC, o.ask DESC NULLS FIRST, o.bid DESC NULLS FIRST) AS rn
    FROM sales AS s LEFT JOIN obs AS o ON o.book = s.book AND o.time < s.order_date + INTERVAL 1 DAY
),
priced AS (SELECT * FROM matched WHERE rn = 1)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(bid) AS BIGINT) AS priced_rows, CAST(count(*) - count(bid) AS BIGINT) AS unpriced_rows,
       CAST(coalesce(sum(sales_price) FILTER (WHERE bid IS NOT NULL), 0) AS DECIMAL(28, 6)) AS paid,
       CAST(coalesce(sum(bid), 0) AS DECIMAL(28, 6)) AS offered,
       CAST(coalesce(sum(bid), 0) - coalesce(sum(sales_price) FILTER (WHERE bid IS NOT NULL), 0) AS DECIMAL(28, 6)) AS margin
FROM priced GROUP BY 1, 2
