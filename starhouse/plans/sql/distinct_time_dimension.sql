-- The time dimension with each timestamp once.
SELECT DISTINCT * FROM ({dim_time})
