-- Each sales fact with order, book and calendar attributes, one row per fact.
WITH fact AS ({fact_rebuy_sales}), orders AS ({dim_order}), books AS ({dim_book})
SELECT f.sales_id, f.order_id, f.order_date, f.book_ean, f.sales_price, f.shipping_cost, f.voucher_discount,
       o.status, o.email, o.voucher_code, b.title, b.publisher,
       CAST(week(f.order_date) AS INTEGER) AS week, CAST(isodow(f.order_date) AS INTEGER) AS weekday
FROM fact AS f
LEFT JOIN orders AS o ON o.order_id = f.order_id
LEFT JOIN books AS b ON b.book_ean = right(f.book_ean, 13)
