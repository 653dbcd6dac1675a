SELECT sls_order_dt AS order_date, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS quantity,
       CAST(sum(sls_sales) AS DECIMAL(20,2)) AS sales, count(DISTINCT upper(trim(sls_ord_num))) AS orders
FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY sls_order_dt
