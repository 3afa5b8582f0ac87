-- Order headers with the day-first order date parsed.
SELECT *, make_timestamp(
    CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 3) AS BIGINT),
    CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 2) AS BIGINT),
    CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 1) AS BIGINT),
    0, 0, 0) AS order_date
FROM order_overview
