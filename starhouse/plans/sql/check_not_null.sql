-- NULL counts of input values feeding required warehouse columns.
SELECT * , null_count = 0 AS passed FROM (
    SELECT 'scraped_books' AS table_name, 'timestamp' AS column_name,
           CAST(count(*) FILTER (WHERE TRY_CAST("timestamp" AS TIMESTAMP) IS NULL) AS BIGINT) AS null_count FROM scraped_books
    UNION ALL SELECT 'scraped_books', 'rebuy_ean', CAST(count(*) FILTER (WHERE rebuy_ean IS NULL) AS BIGINT) FROM scraped_books
    UNION ALL SELECT 'scraped_books', 'rebuy_title', CAST(count(*) FILTER (WHERE rebuy_title IS NULL) AS BIGINT) FROM scraped_books
    UNION ALL SELECT 'scraped_books', 'abitrage', CAST(count(*) FILTER (WHERE abitrage IS NULL) AS BIGINT) FROM scraped_books
    UNION ALL SELECT 'ordered_books', 'Auftragsnummer', CAST(count(*) FILTER (WHERE Auftragsnummer IS NULL) AS BIGINT) FROM ordered_books
    UNION ALL SELECT 'order_overview', 'Auftragsnummer', CAST(count(*) FILTER (WHERE Auftragsnummer IS NULL) AS BIGINT) FROM order_overview
    UNION ALL SELECT 'order_overview', 'Erstellt_am', CAST(count(*) FILTER (WHERE Erstellt_am IS NULL) AS BIGINT) FROM order_overview
)
