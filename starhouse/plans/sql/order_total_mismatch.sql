-- Orders whose exported total differs from lines + shipping + voucher.
WITH lines AS (
    SELECT Auftragsnummer, sum(CAST(Preis AS DECIMAL(18, 6))) AS total FROM ordered_books GROUP BY 1
),
h AS (
    SELECT o.Auftragsnummer AS order_id,
           CAST(replace(replace(left(Gesamtpreis, length(Gesamtpreis) - 2), '.', ''), ',', '.') AS DECIMAL(18, 6)) AS exported,
           CAST(coalesce(l.total, 0)
                + coalesce(CAST(replace(left(Versandkosten_Preis, length(Versandkosten_Preis) - 2), ',', '.') AS DECIMAL(18, 6)), 0)
                + coalesce(CAST(replace(left(Gutschein_Preis, length(Gutschein_Preis) - 2), ',', '.') AS DECIMAL(18, 6)), 0)
                AS DECIMAL(18, 6)) AS expected
    FROM order_overview AS o LEFT JOIN lines AS l ON l.Auftragsnummer = o.Auftragsnummer
)
SELECT order_id, exported, expected, CAST(exported - expected AS DECIMAL(18, 6)) AS difference
FROM h WHERE exported <> expected
