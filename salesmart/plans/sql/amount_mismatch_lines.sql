SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity, sls_price,
       CAST(CAST(sls_quantity AS DECIMAL(10,0)) * sls_price AS DECIMAL(21,2)) AS expected,
       CAST(sls_sales - CAST(sls_quantity AS DECIMAL(10,0)) * sls_price AS DECIMAL(22,2)) AS difference
FROM s_sales
WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
  AND sls_sales <> CAST(sls_quantity AS DECIMAL(10,0)) * sls_price
