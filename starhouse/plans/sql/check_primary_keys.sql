-- Repeated order numbers, and scrape times and books whose converted rows differ.
WITH orders AS (
    SELECT Auftragsnummer AS order_id, Auftragsstatus, TRY_CAST(Anzahl_Pakete AS INTEGER) AS packages,
           Gutschein, Email
    FROM order_overview
),
facts AS (
    SELECT DISTINCT
        TRY_CAST("timestamp" AS TIMESTAMP) AS scraped_timestamp, rebuy_ean,
        TRY_CAST(nullif(rebuy_price, '') AS DECIMAL(18, 6)) AS rebuy_price,
        TRY_CAST(nullif(momox_price, '') AS DECIMAL(18, 6)) AS momox_price,
        TRY_CAST(nullif(rebuy_publication_year, '') AS INTEGER) AS rebuy_year,
        TRY_CAST(nullif(momox_publication_year, '') AS INTEGER) AS momox_year,
        TRY_CAST(nullif(spread, '') AS DECIMAL(18, 6)) AS spread, TRY_CAST(abitrage AS INTEGER) AS flag,
        momox_status, TRY_CAST(nullif(momox_reference_price, '') AS DECIMAL(18, 6)) AS reference_price,
        TRY_CAST(nullif(momox_warehouse_status, '') AS INTEGER) AS warehouse_status,
        TRY_CAST(nullif(momox_demand_rating, '') AS INTEGER) AS demand_rating,
        rebuy_condition, rebuy_availability
    FROM scraped_books
),
books AS (
    SELECT DISTINCT
        right(rebuy_ean, 13) AS book_ean, rebuy_title, rebuy_categories, rebuy_language, rebuy_link,
        TRY_CAST(nullif(rebuy_rating, '') AS DECIMAL(18, 6)) AS rating,
        TRY_CAST(rebuy_number_of_ratings AS INTEGER) AS ratings, rebuy_author, rebuy_product_form, rebuy_publisher,
        rebuy_description, rebuy_original_title,
        TRY_CAST(replace(left(rebuy_width, length(rebuy_width) - 3), ',', '.') AS DECIMAL(18, 6)) AS width,
        TRY_CAST(replace(left(rebuy_height, length(rebuy_height) - 3), ',', '.') AS DECIMAL(18, 6)) AS height
    FROM scraped_books
)
SELECT 'dim_order' AS table_name, order_id AS key_value, CAST(count(DISTINCT orders) AS BIGINT) AS distinct_rows, true AS fatal
FROM orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_scraped_books', strftime(scraped_timestamp, '%Y-%m-%d %H:%M:%S.%f'), CAST(count(*) AS BIGINT), false
FROM facts GROUP BY scraped_timestamp HAVING count(*) > 1
UNION ALL
SELECT 'dim_book', book_ean, CAST(count(*) AS BIGINT), false
FROM books GROUP BY book_ean HAVING count(*) > 1
