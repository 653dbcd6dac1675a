WITH st AS (
  SELECT upper(prd_key) AS k, bool_or(prd_end_dt IS NULL) AS has_open FROM s_products GROUP BY upper(prd_key)
), l AS (
  SELECT s.*, st.k IS NOT NULL AS has_version, st.has_open,
         EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id) AS known_customer
  FROM s_sales s LEFT JOIN st ON upper(s.sls_prd_key) = st.k
)
SELECT 'blank_customer' AS reason, count(*) FILTER (WHERE sls_cust_id IS NULL) AS lines,
       CAST(sum(sls_sales) FILTER (WHERE sls_cust_id IS NULL) AS DECIMAL(20,2)) AS sales FROM l
UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE sls_cust_id IS NOT NULL AND NOT known_customer),
       CAST(sum(sls_sales) FILTER (WHERE sls_cust_id IS NOT NULL AND NOT known_customer) AS DECIMAL(20,2)) FROM l
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE NOT has_version),
       CAST(sum(sls_sales) FILTER (WHERE NOT has_version) AS DECIMAL(20,2)) FROM l
UNION ALL SELECT 'retired_product', count(*) FILTER (WHERE has_version AND NOT has_open),
       CAST(sum(sls_sales) FILTER (WHERE has_version AND NOT has_open) AS DECIMAL(20,2)) FROM l
UNION ALL SELECT 'undated', count(*) FILTER (WHERE sls_order_dt IS NULL),
       CAST(sum(sls_sales) FILTER (WHERE sls_order_dt IS NULL) AS DECIMAL(20,2)) FROM l
