-- The three books with most sales rows per calendar month; ties by EAN.
WITH sales AS ({sales_rows}),
counts AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           right(book_ean, 13) AS book_ean, CAST(count(*) AS BIGINT) AS sale_rows
    FROM sales WHERE book_ean IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY sale_rows DESC, book_ean) AS INTEGER) AS rank
    FROM counts
)
SELECT year, month, rank, book_ean, sale_rows FROM ranked WHERE rank <= 3
