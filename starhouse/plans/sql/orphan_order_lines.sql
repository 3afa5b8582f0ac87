-- Order numbers of lines without a header, with their line count and total.
SELECT Auftragsnummer AS order_id, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(CAST(Preis AS DECIMAL(18, 6))) AS DECIMAL(18, 6)) AS line_total
FROM ordered_books
WHERE Auftragsnummer NOT IN (SELECT Auftragsnummer FROM order_overview)
GROUP BY 1
