-- Books sold, rows and revenue per publisher through the book dimension.
WITH sales AS ({sales_rows}), books AS ({dim_book})
SELECT b.publisher, CAST(count(DISTINCT b.book_ean) AS BIGINT) AS books, CAST(count(*) AS BIGINT) AS sale_rows,
       CAST(sum(s.sales_price) AS DECIMAL(28, 6)) AS revenue
FROM sales AS s JOIN books AS b ON b.book_ean = right(s.book_ean, 13)
WHERE s.book_ean IS NOT NULL GROUP BY b.publisher
