WITH k AS (
  SELECT *, upper(sls_ord_num) AS ko, upper(sls_prd_key) AS kp FROM s_sales_ts
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), latest AS (SELECT ko, kp, max(load_ts) AS lt FROM k GROUP BY ko, kp)
SELECT DISTINCT k.sls_ord_num, k.sls_prd_key, k.sls_cust_id, k.sls_order_dt, k.sls_ship_dt, k.sls_due_dt, k.sls_sales,
       k.sls_quantity, k.sls_price, k.load_ts
FROM k JOIN latest l ON k.ko = l.ko AND k.kp = l.kp AND k.load_ts = l.lt
