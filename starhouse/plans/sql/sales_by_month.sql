-- Sales per calendar month of the order date; shipping and vouchers once per order.
WITH sales AS ({sales_rows}),
per_order AS (
    SELECT order_id, any_value(order_date) AS order_date, any_value(shipping_cost) AS shipping,
           any_value(voucher_discount) AS voucher
    FROM sales GROUP BY order_id
),
lines AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           count(DISTINCT order_id) AS orders, count(*) AS sale_rows, sum(sales_price) AS revenue
    FROM sales GROUP BY ALL
),
orders AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           sum(shipping) AS shipping, sum(voucher) AS vouchers
    FROM per_order GROUP BY ALL
)
SELECT l.year, l.month, CAST(l.orders AS BIGINT) AS orders, CAST(l.sale_rows AS BIGINT) AS sale_rows,
       CAST(l.revenue AS DECIMAL(28, 6)) AS revenue, CAST(o.shipping AS DECIMAL(28, 6)) AS shipping,
       CAST(o.vouchers AS DECIMAL(28, 6)) AS vouchers,
       CAST(l.revenue + o.shipping + o.vouchers AS DECIMAL(28, 6)) AS net
FROM lines AS l JOIN orders AS o ON l.year IS NOT DISTINCT FROM o.year AND l.month IS NOT DISTINCT FROM o.month
