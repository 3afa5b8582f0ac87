-- Row counts of the two order staging tables.
SELECT 'staging_ordered_books' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ordered_books
UNION ALL SELECT 'staging_order_overview', CAST(count(*) AS BIGINT) FROM order_overview
