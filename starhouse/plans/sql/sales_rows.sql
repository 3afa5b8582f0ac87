-- Distinct order-line rows linked to every EAN of their exact title and to
-- their order header (missing header: NULL date, zero shipping and voucher).
WITH pairs AS (
    SELECT DISTINCT rebuy_title, rebuy_ean FROM scraped_books
),
hdr AS (
    SELECT
        Auftragsnummer,
        make_timestamp(
            CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 3) AS BIGINT),
            CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 2) AS BIGINT),
            CAST(regexp_extract(Erstellt_am, '^(\d{1,2})\D(\d{1,2})\D(\d{4})', 1) AS BIGINT),
            0, 0, 0) AS order_date,
        CAST(replace(left(Versandkosten_Preis, length(Versandkosten_Preis) - 2), ',', '.') AS DECIMAL(18, 6)) AS ship,
        CAST(replace(left(Gutschein_Preis, length(Gutschein_Preis) - 2), ',', '.') AS DECIMAL(18, 6)) AS vouch
    FROM order_overview
)
SELECT DISTINCT
    l.Auftragsnummer AS order_id,
    h.order_date,
    p.rebuy_ean AS book_ean,
    CAST(l.Preis AS DECIMAL(18, 6)) AS sales_price,
    CAST(coalesce(h.ship, 0) AS DECIMAL(18, 6)) AS shipping_cost,
    CAST(coalesce(h.vouch, 0) AS DECIMAL(18, 6)) AS voucher_discount
FROM ordered_books AS l
LEFT JOIN pairs AS p ON l.Titel = p.rebuy_title
LEFT JOIN hdr AS h ON l.Auftragsnummer = h.Auftragsnummer
