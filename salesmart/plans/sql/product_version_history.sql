SELECT prd_key, CAST(row_number() OVER w AS INTEGER) AS version, prd_id, prd_start_dt, prd_end_dt,
       lead(prd_start_dt) OVER w AS next_start_dt, prd_cost, lag(prd_cost) OVER w AS previous_cost,
       CAST(prd_cost - lag(prd_cost) OVER w AS DECIMAL(11,2)) AS cost_change,
       prd_end_dt IS NULL AS is_open, coalesce(prd_end_dt < prd_start_dt, false) AS end_before_start
FROM s_products
WHERE prd_key IS NOT NULL AND prd_key <> '' AND prd_start_dt IS NOT NULL
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id)
