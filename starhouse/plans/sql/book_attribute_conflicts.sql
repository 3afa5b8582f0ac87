-- Books whose attributes vary between scrapes (distinct non-NULL raw texts).
WITH per_book AS (
    SELECT right(rebuy_ean, 13) AS book_ean, CAST(count(*) AS BIGINT) AS scrape_rows,
           CAST(count(DISTINCT rebuy_title) AS BIGINT) AS titles, CAST(count(DISTINCT rebuy_author) AS BIGINT) AS authors,
           CAST(count(DISTINCT rebuy_publisher) AS BIGINT) AS publishers,
           CAST(count(DISTINCT rebuy_categories) AS BIGINT) AS categories,
           CAST(count(DISTINCT rebuy_rating) AS BIGINT) AS ratings,
           CAST(count(DISTINCT rebuy_number_of_ratings) AS BIGINT) AS rating_counts
    FROM scraped_books GROUP BY 1
)
SELECT * FROM per_book
WHERE titles > 1 OR authors > 1 OR publishers > 1 OR categories > 1 OR ratings > 1 OR rating_counts > 1
