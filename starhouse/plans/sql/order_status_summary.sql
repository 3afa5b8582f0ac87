-- Orders, share, lines and line value per order status.
WITH lines AS (SELECT Auftragsnummer, count(*) AS n, sum(CAST(Preis AS DECIMAL(18, 6))) AS total FROM ordered_books GROUP BY 1)
SELECT o.Auftragsstatus AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_overview) AS share,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(l.total), 0) AS DECIMAL(28, 6)) AS items_total
FROM order_overview AS o LEFT JOIN lines AS l ON l.Auftragsnummer = o.Auftragsnummer GROUP BY 1
