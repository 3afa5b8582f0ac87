-- Monthly sales beside scrape counts of the price fact; months of either side.
WITH sales AS ({sales_rows}),
per_order AS (
    SELECT order_id, any_value(order_date) AS order_date, sum(sales_price) AS revenue,
           any_value(shipping_cost) + any_value(voucher_discount) AS extra
    FROM sales GROUP BY order_id
),
sales_side AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           count(*) AS orders, sum(revenue) AS revenue, sum(revenue) + sum(extra) AS net
    FROM per_order WHERE order_date IS NOT NULL GROUP BY 1, 2
),
facts AS ({fact_scraped_books}),
scrape_side AS (
    SELECT CAST(year(scraped_timestamp) AS INTEGER) AS year, CAST(month(scraped_timestamp) AS INTEGER) AS month,
           count(*) AS scrapes, count(*) FILTER (WHERE is_arbitrage = 1) AS flagged,
           count(DISTINCT right(book_ean, 13)) AS books
    FROM facts GROUP BY 1, 2
)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
       CAST(coalesce(a.orders, 0) AS BIGINT) AS orders, CAST(coalesce(a.revenue, 0) AS DECIMAL(28, 6)) AS revenue,
       CAST(coalesce(a.net, 0) AS DECIMAL(28, 6)) AS net, CAST(coalesce(b.scrapes, 0) AS BIGINT) AS scrapes,
       CAST(coalesce(b.flagged, 0) AS BIGINT) AS flagged, CAST(coalesce(b.books, 0) AS BIGINT) AS books
FROM sales_side AS a FULL JOIN scrape_side AS b ON a.year = b.year AND a.month = b.month
