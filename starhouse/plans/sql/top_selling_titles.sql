-- The twenty titles with most ordered lines; ties by title.
WITH t AS (
    SELECT Titel AS title, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT Auftragsnummer) AS BIGINT) AS orders,
           CAST(sum(CAST(Preis AS DECIMAL(18, 6))) AS DECIMAL(28, 6)) AS revenue
    FROM ordered_books WHERE Titel IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, title) AS INTEGER) AS rank, title, lines, orders, revenue
FROM t ORDER BY lines DESC, title LIMIT 20
