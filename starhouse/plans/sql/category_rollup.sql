-- Scrapes and books for every prefix level of the category path.
WITH parts AS (
    SELECT right(rebuy_ean, 13) AS book, list_transform(string_split(rebuy_categories, '>'), lambda x: trim(x)) AS p
    FROM scraped_books WHERE rebuy_categories IS NOT NULL
),
levels AS (
    SELECT book, CAST(l AS INTEGER) AS level, array_to_string(p[1:l], ' > ') AS path
    FROM parts, range(1, len(p) + 1) AS r(l)
)
SELECT level, path, CAST(count(*) AS BIGINT) AS scrapes, CAST(count(DISTINCT book) AS BIGINT) AS books
FROM levels GROUP BY 1, 2
