-- Orders, dates, lines and line value per customer (address trimmed, lower-cased).
WITH h AS (SELECT *, lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS customer FROM ({order_dates})),
lines AS (SELECT Auftragsnummer, count(*) AS n, sum(CAST(Preis AS DECIMAL(18, 6))) AS total FROM ordered_books GROUP BY 1)
SELECT h.customer, CAST(count(*) AS BIGINT) AS orders, min(h.order_date) AS first_order, max(h.order_date) AS last_order,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(l.total), 0) AS DECIMAL(28, 6)) AS items_total
FROM h LEFT JOIN lines AS l ON l.Auftragsnummer = h.Auftragsnummer GROUP BY 1
