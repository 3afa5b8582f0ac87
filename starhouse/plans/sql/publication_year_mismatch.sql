-- Books whose shops report different publication years, rows per year pair.
WITH y AS (
    SELECT right(rebuy_ean, 13) AS book_ean, TRY_CAST(rebuy_publication_year AS INTEGER) AS rebuy_year,
           TRY_CAST(momox_publication_year AS INTEGER) AS momox_year
    FROM scraped_books
)
SELECT book_ean, rebuy_year, momox_year, CAST(count(*) AS BIGINT) AS rows
FROM y WHERE rebuy_year IS NOT NULL AND momox_year IS NOT NULL AND rebuy_year <> momox_year GROUP BY 1, 2, 3
