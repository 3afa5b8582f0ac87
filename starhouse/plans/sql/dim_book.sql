-- One cleaned row per normalised EAN, from its earliest scrape; ties go to the
-- smallest other output columns in table order, NULLs last.
WITH typed AS (
    SELECT
        CAST("timestamp" AS TIMESTAMP) AS scraped_at,
        right(rebuy_ean, 13) AS book_ean,
        rebuy_title AS title,
        rebuy_categories AS categories,
        rebuy_language AS language,
        rebuy_link AS link,
        CAST(nullif(rebuy_rating, '') AS DECIMAL(18, 6)) AS rating,
        CAST(rebuy_number_of_ratings AS INTEGER) AS number_of_ratings,
        rebuy_author AS author,
        rebuy_product_form AS product_form,
        rebuy_publisher AS publisher,
        rebuy_description AS description,
        rebuy_original_title AS original_title,
        CAST(replace(left(rebuy_width, length(rebuy_width) - 3), ',', '.') AS DECIMAL(18, 6)) AS width,
        CAST(replace(left(rebuy_height, length(rebuy_height) - 3), ',', '.') AS DECIMAL(18, 6)) AS height
    FROM scraped_books
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY book_ean
        ORDER BY scraped_at, title NULLS LAST, categories NULLS LAST, language NULLS LAST, link NULLS LAST,
                 rating NULLS LAST, number_of_ratings NULLS LAST, author NULLS LAST, product_form NULLS LAST,
                 publisher NULLS LAST, description NULLS LAST, original_title NULLS LAST, width NULLS LAST,
                 height NULLS LAST
    ) AS rn
    FROM typed
)
SELECT book_ean, title, categories, language, link, rating, number_of_ratings, author, product_form,
       publisher, description, original_title, width, height
FROM ranked
WHERE rn = 1
