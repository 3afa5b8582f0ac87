-- Every scrape time plus every distinct day-first order date, with calendar parts.
WITH times AS (
    SELECT CAST("timestamp" AS TIMESTAMP) AS ts FROM scraped_books
    UNION ALL
    SELECT DISTINCT make_timestamp(
        CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 3) AS BIGINT),
        CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 2) AS BIGINT),
        CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 1) AS BIGINT),
        0, 0, 0) AS ts
    FROM order_overview
)
SELECT
    ts AS "timestamp",
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST(day(ts) AS INTEGER) AS day,
    CAST(week(ts) AS INTEGER) AS week,
    CAST(month(ts) AS INTEGER) AS month,
    CAST(year(ts) AS INTEGER) AS year,
    CAST(isodow(ts) AS INTEGER) AS weekday
FROM times
