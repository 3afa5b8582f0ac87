-- Price facts with book attributes and calendar parts.
WITH facts AS ({fact_scraped_books}), books AS ({dim_book})
SELECT f.scraped_timestamp, f.book_ean, f.rebuy_price, f.momox_price, f.is_arbitrage,
       b.title, b.categories, b.language, b.product_form, CAST(f.scraped_timestamp AS DATE) AS scrape_date,
       CAST(week(f.scraped_timestamp) AS INTEGER) AS week, CAST(isodow(f.scraped_timestamp) AS INTEGER) AS weekday
FROM facts AS f LEFT JOIN books AS b ON b.book_ean = right(f.book_ean, 13)
