-- Sales per normalised EAN with the title of the book dimension.
WITH sales AS ({sales_rows}), books AS ({dim_book})
SELECT right(s.book_ean, 13) AS book_ean, any_value(b.title) AS title, CAST(count(*) AS BIGINT) AS sale_rows,
       CAST(count(DISTINCT s.order_id) AS BIGINT) AS orders, CAST(sum(s.sales_price) AS DECIMAL(28, 6)) AS revenue
FROM sales AS s LEFT JOIN books AS b ON b.book_ean = right(s.book_ean, 13)
WHERE s.book_ean IS NOT NULL GROUP BY 1
