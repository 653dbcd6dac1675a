WITH cust AS (
  SELECT NULLIF(trim(cst_id), '') IS NULL AS blank_id,
         CASE WHEN regexp_full_match(trim(cst_id), '[0-9]+') THEN TRY_CAST(trim(cst_id) AS INTEGER) END AS pid,
         NULLIF(trim(cst_create_date), '') AS cd,
         CASE WHEN regexp_full_match(trim(cst_create_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(trim(cst_create_date), '%d-%m-%Y') AS DATE) END AS pd
  FROM crm_cust_info
), sales AS (
  SELECT TRY_CAST(NULLIF(trim(sls_sales), '') AS DECIMAL(10,2)) AS amount,
         CASE WHEN regexp_full_match(trim(sls_quantity), '[0-9]+') THEN TRY_CAST(trim(sls_quantity) AS INTEGER) END AS qty,
         abs(TRY_CAST(NULLIF(trim(sls_price), '') AS DECIMAL(10,2))) AS price,
         CASE WHEN regexp_full_match(trim(sls_order_dt), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_order_dt), '%Y%m%d') AS DATE) END AS odt
  FROM crm_sales_details
), per_number AS (
  SELECT prd_key, count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_rows FROM s_products GROUP BY prd_key
)
SELECT 'crm_cust_info' AS table_name, 'blank_id' AS "check", count(*) FILTER (WHERE blank_id) AS violations FROM cust
UNION ALL SELECT 'crm_cust_info', 'bad_id', count(*) FILTER (WHERE NOT blank_id AND pid IS NULL) FROM cust
UNION ALL SELECT 'crm_cust_info', 'duplicate_id', count(pid) - count(DISTINCT pid) FROM cust
UNION ALL SELECT 'crm_cust_info', 'bad_create_date', count(*) FILTER (WHERE cd IS NOT NULL AND pd IS NULL) FROM cust
UNION ALL SELECT 'crm_prd_info', 'end_before_start', count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM s_products
UNION ALL SELECT 'crm_prd_info', 'no_open_version', count(*) FILTER (WHERE open_rows = 0) FROM per_number
UNION ALL SELECT 'crm_prd_info', 'many_open_versions', count(*) FILTER (WHERE open_rows >= 2) FROM per_number
UNION ALL SELECT 'crm_prd_info', 'unknown_category', count(*) FROM s_products p
  WHERE NOT EXISTS (SELECT 1 FROM s_categories g WHERE upper(g.id) = upper(p.cat_id))
UNION ALL SELECT 'crm_sales_details', 'bad_order_date', count(*) FILTER (WHERE odt IS NULL) FROM sales
UNION ALL SELECT 'crm_sales_details', 'bad_quantity', count(*) FILTER (WHERE qty IS NULL) FROM sales
UNION ALL SELECT 'crm_sales_details', 'amount_mismatch',
  count(*) FILTER (WHERE amount > 0 AND qty IS NOT NULL AND price IS NOT NULL AND amount <> CAST(qty AS DECIMAL(10,0)) * price) FROM sales
UNION ALL SELECT 'crm_sales_details', 'unknown_product', count(*) FROM s_sales s
  WHERE NOT EXISTS (SELECT 1 FROM g_dim_products p WHERE upper(p.product_number) = upper(s.sls_prd_key))
UNION ALL SELECT 'crm_sales_details', 'unknown_customer', count(*) FROM s_sales s
  WHERE NOT EXISTS (SELECT 1 FROM g_dim_customers c WHERE c.customer_id = s.sls_cust_id)
UNION ALL SELECT 'erp_cust_az12', 'future_birthdate', count(*) FROM erp_cust_az12
  WHERE regexp_full_match(trim(bdate), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
    AND CAST(try_strptime(trim(bdate), '%d-%m-%Y') AS DATE) > DATE '{as_of}'
UNION ALL SELECT 'erp_loc_a101', 'blank_country', count(*) FROM erp_loc_a101 WHERE NULLIF(trim(cntry), '') IS NULL
