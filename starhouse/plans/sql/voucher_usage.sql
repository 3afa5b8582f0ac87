-- Orders, discount and line value per voucher code.
WITH lines AS (SELECT Auftragsnummer, sum(CAST(Preis AS DECIMAL(18, 6))) AS total FROM ordered_books GROUP BY 1)
SELECT o.Gutschein AS voucher_code, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(coalesce(CAST(replace(left(o.Gutschein_Preis, length(o.Gutschein_Preis) - 2), ',', '.') AS DECIMAL(18, 6)), 0))
            AS DECIMAL(28, 6)) AS discount,
       CAST(coalesce(sum(l.total), 0) AS DECIMAL(28, 6)) AS items_total
FROM order_overview AS o LEFT JOIN lines AS l ON l.Auftragsnummer = o.Auftragsnummer
WHERE o.Gutschein IS NOT NULL GROUP BY 1
