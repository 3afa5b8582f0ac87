-- The scrape history with typed time, prices and years, and its calendar date.
SELECT
    TRY_CAST("timestamp" AS TIMESTAMP) AS "timestamp", rebuy_ean, rebuy_title, rebuy_categories, rebuy_language,
    rebuy_link, rebuy_rating, rebuy_number_of_ratings, rebuy_author, rebuy_product_form, rebuy_publisher,
    rebuy_description, rebuy_original_title, rebuy_width, rebuy_height,
    CAST(nullif(trim(rebuy_price), '') AS DECIMAL(18, 6)) AS rebuy_price,
    CAST(nullif(trim(momox_price), '') AS DECIMAL(18, 6)) AS momox_price,
    CAST(nullif(trim(rebuy_publication_year), '') AS INTEGER) AS rebuy_publication_year,
    CAST(nullif(trim(momox_publication_year), '') AS INTEGER) AS momox_publication_year,
    spread, momox_status, abitrage, momox_reference_price, momox_warehouse_status, momox_demand_rating,
    rebuy_condition, rebuy_availability, landed_at,
    CAST(TRY_CAST("timestamp" AS TIMESTAMP) AS DATE) AS date
FROM scraped_books
