WITH starts AS (
  SELECT * FROM (
    SELECT upper(prd_key) AS k, prd_start_dt, prd_id, prd_cost,
           row_number() OVER (PARTITION BY upper(prd_key), prd_start_dt ORDER BY prd_id DESC NULLS LAST) AS rn
    FROM s_products WHERE prd_start_dt IS NOT NULL
  ) WHERE rn = 1
), iv AS (
  SELECT k, prd_start_dt AS valid_from, lead(prd_start_dt) OVER (PARTITION BY k ORDER BY prd_start_dt) AS valid_until,
         prd_id, prd_cost
  FROM starts
)
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, iv.prd_id AS product_id,
       s.sls_order_dt AS order_date, s.sls_quantity AS quantity, s.sls_sales AS sales_amount,
       iv.prd_cost AS unit_cost,
       CAST(s.sls_sales - CAST(s.sls_quantity AS DECIMAL(10,0)) * iv.prd_cost AS DECIMAL(22,2)) AS line_margin
FROM s_sales s
LEFT JOIN iv ON upper(s.sls_prd_key) = iv.k AND iv.valid_from <= s.sls_order_dt
            AND (iv.valid_until IS NULL OR s.sls_order_dt < iv.valid_until)
