-- Sales whose raw EAN is no dim_book key, and whether its last 13 characters are.
WITH fact AS ({fact_rebuy_sales}), books AS ({dim_book})
SELECT f.sales_id, f.book_ean, right(f.book_ean, 13) AS normalised_ean,
       right(f.book_ean, 13) IN (SELECT book_ean FROM books) AS resolvable
FROM fact AS f
WHERE f.book_ean IS NOT NULL AND f.book_ean NOT IN (SELECT book_ean FROM books)
