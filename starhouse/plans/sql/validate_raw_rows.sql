-- Raw values that would fail the warehouse load, with the number of rows carrying each.
WITH found AS (
    SELECT 'scraped_books' AS table_name, c.column_name, c.bad_value
    FROM scraped_books,
    LATERAL (VALUES
        ('timestamp', "timestamp", TRY_CAST("timestamp" AS TIMESTAMP) IS NULL),
        ('rebuy_ean', rebuy_ean, rebuy_ean IS NULL),
        ('rebuy_title', rebuy_title, rebuy_title IS NULL),
        ('rebuy_price', rebuy_price, rebuy_price <> '' AND TRY_CAST(rebuy_price AS DECIMAL(18, 6)) IS NULL),
        ('momox_price', momox_price, momox_price <> '' AND TRY_CAST(momox_price AS DECIMAL(18, 6)) IS NULL),
        ('rebuy_publication_year', rebuy_publication_year,
            rebuy_publication_year <> '' AND TRY_CAST(rebuy_publication_year AS INTEGER) IS NULL),
        ('momox_publication_year', momox_publication_year,
            momox_publication_year <> '' AND TRY_CAST(momox_publication_year AS INTEGER) IS NULL),
        ('rebuy_rating', rebuy_rating, rebuy_rating <> '' AND TRY_CAST(rebuy_rating AS DECIMAL(18, 6)) IS NULL),
        ('rebuy_number_of_ratings', rebuy_number_of_ratings,
            rebuy_number_of_ratings IS NOT NULL AND TRY_CAST(rebuy_number_of_ratings AS INTEGER) IS NULL),
        ('rebuy_width', rebuy_width, rebuy_width IS NOT NULL
            AND TRY_CAST(replace(left(rebuy_width, length(rebuy_width) - 3), ',', '.') AS DECIMAL(18, 6)) IS NULL),
        ('rebuy_height', rebuy_height, rebuy_height IS NOT NULL
            AND TRY_CAST(replace(left(rebuy_height, length(rebuy_height) - 3), ',', '.') AS DECIMAL(18, 6)) IS NULL),
        ('momox_reference_price', momox_reference_price,
            momox_reference_price <> '' AND TRY_CAST(momox_reference_price AS DECIMAL(18, 6)) IS NULL),
        ('momox_warehouse_status', momox_warehouse_status,
            momox_warehouse_status <> '' AND TRY_CAST(momox_warehouse_status AS INTEGER) IS NULL),
        ('momox_demand_rating', momox_demand_rating,
            momox_demand_rating <> '' AND TRY_CAST(momox_demand_rating AS INTEGER) IS NULL),
        ('spread', spread, spread <> '' AND TRY_CAST(spread AS DECIMAL(18, 6)) IS NULL),
        ('abitrage', abitrage, TRY_CAST(abitrage AS INTEGER) IS NULL)
    ) AS c(column_name, bad_value, failing)
    WHERE c.failing
    UNION ALL
    SELECT 'ordered_books', c.column_name, c.bad_value
    FROM ordered_books,
    LATERAL (VALUES
        ('Auftragsnummer', Auftragsnummer, Auftragsnummer IS NULL),
        ('Preis', Preis, Preis IS NOT NULL AND TRY_CAST(Preis AS DECIMAL(18, 6)) IS NULL)
    ) AS c(column_name, bad_value, failing)
    WHERE c.failing
    UNION ALL
    SELECT 'order_overview', c.column_name, c.bad_value
    FROM order_overview,
    LATERAL (VALUES
        ('Auftragsnummer', Auftragsnummer, Auftragsnummer IS NULL),
        ('Erstellt_am', Erstellt_am, Erstellt_am IS NULL
            OR NOT regexp_full_match(Erstellt_am, '(?s)(\d{1,2})\D(\d{1,2})\D(\d{4})(\D.*)?')),
        ('Anzahl_Pakete', Anzahl_Pakete, Anzahl_Pakete IS NOT NULL AND TRY_CAST(Anzahl_Pakete AS INTEGER) IS NULL),
        ('Versandkosten_Preis', Versandkosten_Preis, Versandkosten_Preis IS NOT NULL AND TRY_CAST(
            replace(left(Versandkosten_Preis, length(Versandkosten_Preis) - 2), ',', '.') AS DECIMAL(18, 6)) IS NULL),
        ('Gutschein_Preis', Gutschein_Preis, Gutschein_Preis IS NOT NULL AND TRY_CAST(
            replace(left(Gutschein_Preis, length(Gutschein_Preis) - 2), ',', '.') AS DECIMAL(18, 6)) IS NULL)
    ) AS c(column_name, bad_value, failing)
    WHERE c.failing
)
SELECT table_name, column_name, bad_value, CAST(count(*) AS BIGINT) AS occurrences FROM found GROUP BY 1, 2, 3
