-- One row per order of the sales rows with its status and amounts.
WITH sales AS ({sales_rows})
SELECT s.order_id, any_value(s.order_date) AS order_date, any_value(h.Auftragsstatus) AS status,
       CAST(count(*) AS BIGINT) AS sale_rows, CAST(count(DISTINCT right(s.book_ean, 13)) AS BIGINT) AS books,
       CAST(sum(s.sales_price) AS DECIMAL(28, 6)) AS items_total,
       any_value(s.shipping_cost) AS shipping, any_value(s.voucher_discount) AS voucher,
       CAST(sum(s.sales_price) + any_value(s.shipping_cost) + any_value(s.voucher_discount) AS DECIMAL(28, 6)) AS net
FROM sales AS s LEFT JOIN order_overview AS h ON h.Auftragsnummer = s.order_id
GROUP BY s.order_id
