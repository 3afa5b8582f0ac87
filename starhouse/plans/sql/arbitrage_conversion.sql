-- Share of a book's arbitrage days followed by a sale of it within 14 days.
WITH obs AS ({observations}), sales AS ({sales_rows}),
flagged AS (SELECT DISTINCT book, CAST(time AS DATE) AS d FROM obs WHERE bid - ask >= 3.00),
sold AS (
    SELECT DISTINCT right(book_ean, 13) AS book, CAST(order_date AS DATE) AS d FROM sales
    WHERE book_ean IS NOT NULL AND order_date IS NOT NULL
),
marked AS (
    SELECT f.book, f.d, EXISTS (SELECT 1 FROM sold AS s WHERE s.book = f.book AND s.d BETWEEN f.d AND f.d + 14) AS conv
    FROM flagged AS f
)
SELECT book AS book_ean, CAST(count(*) AS BIGINT) AS flagged_days, CAST(count(*) FILTER (WHERE conv) AS BIGINT) AS converted_days,
       CAST(count(*) FILTER (WHERE conv) AS DOUBLE) / count(*) AS conversion
FROM marked GROUP BY book
