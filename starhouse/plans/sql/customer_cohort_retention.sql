-- Customers by month of first order and how many order again k months later.
WITH a AS (
    SELECT DISTINCT lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')) AS customer,
           CAST(date_trunc('month', order_date) AS DATE) AS m
    FROM ({order_dates})
    WHERE Email IS NOT NULL
),
c AS (SELECT customer, min(m) AS cohort FROM a GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
k AS (
    SELECT c.cohort, CAST(datediff('month', c.cohort, a.m) AS INTEGER) AS months_since, count(*) AS active
    FROM a JOIN c USING (customer) GROUP BY 1, 2
)
SELECT k.cohort, k.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(k.active AS BIGINT) AS active,
       CAST(k.active AS DOUBLE) / s.cohort_size AS share
FROM k JOIN sizes AS s USING (cohort)
