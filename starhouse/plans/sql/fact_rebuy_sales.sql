-- The sales rows numbered 1..N in ascending order of the six value columns, NULLs last.
WITH sales AS ({sales_rows})
SELECT
    CAST(row_number() OVER (
        ORDER BY order_id NULLS LAST, order_date NULLS LAST, book_ean NULLS LAST, sales_price NULLS LAST,
                 shipping_cost NULLS LAST, voucher_discount NULLS LAST
    ) AS BIGINT) AS sales_id,
    order_id, order_date, book_ean, sales_price, shipping_cost, voucher_discount
FROM sales
