-- Row counts of the five warehouse tables.
SELECT table_name, row_count, row_count > 0 AS passed FROM (
    SELECT 'dim_time' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({dim_time})
    UNION ALL SELECT 'dim_order', CAST(count(*) AS BIGINT) FROM ({dim_order})
    UNION ALL SELECT 'dim_book', CAST(count(*) AS BIGINT) FROM ({dim_book})
    UNION ALL SELECT 'fact_rebuy_sales', CAST(count(*) AS BIGINT) FROM ({sales_rows})
    UNION ALL SELECT 'fact_scraped_books', CAST(count(*) AS BIGINT) FROM ({fact_scraped_books})
)
