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
), costed AS (
  SELECT s.sls_order_dt AS order_date, upper(s.sls_prd_key) AS product_number, iv.prd_id AS product_id,
         s.sls_sales AS sales_amount, CAST(s.sls_quantity AS DECIMAL(10,0)) * iv.prd_cost AS line_cost,
         iv.prd_cost AS unit_cost
  FROM s_sales s
  LEFT JOIN iv ON upper(s.sls_prd_key) = iv.k AND iv.valid_from <= s.sls_order_dt
              AND (iv.valid_until IS NULL OR s.sls_order_dt < iv.valid_until)
  WHERE s.sls_order_dt IS NOT NULL AND s.sls_prd_key IS NOT NULL
), monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, product_number,
         count(*) AS lines,
         count(*) FILTER (WHERE unit_cost IS NULL) AS unpriced_lines,
         count(DISTINCT product_id) AS versions,
         CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales,
         CAST(sum(sales_amount) FILTER (WHERE unit_cost IS NOT NULL) AS DECIMAL(38,2)) AS priced_sales,
         CAST(sum(line_cost) AS DECIMAL(38,2)) AS cost,
         CAST(sum(CAST(sales_amount - line_cost AS DECIMAL(22,2))) AS DECIMAL(38,2)) AS margin
  FROM costed
  GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN priced_sales <> 0 THEN round(100.0 * CAST(margin AS DOUBLE) / CAST(priced_sales AS DOUBLE), 2) END AS margin_pct
FROM monthly
