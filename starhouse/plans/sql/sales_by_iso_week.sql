-- Sales per ISO week-year and week; shipping and vouchers once per order.
WITH sales AS ({sales_rows}),
per_order AS (
    SELECT order_id, any_value(order_date) AS order_date, any_value(shipping_cost) AS shipping,
           any_value(voucher_discount) AS voucher, count(*) AS sale_rows, sum(sales_price) AS revenue
    FROM sales GROUP BY order_id
)
SELECT CAST(isoyear(order_date) AS INTEGER) AS week_year, CAST(week(order_date) AS INTEGER) AS week,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(sale_rows) AS BIGINT) AS sale_rows,
       CAST(sum(revenue) AS DECIMAL(28, 6)) AS revenue, CAST(sum(shipping) AS DECIMAL(28, 6)) AS shipping,
       CAST(sum(voucher) AS DECIMAL(28, 6)) AS vouchers
FROM per_order WHERE order_date IS NOT NULL GROUP BY 1, 2
