WITH c AS (
  SELECT *,
    NULLIF(trim(sls_ord_num), '') AS c_ord,
    NULLIF(trim(sls_prd_key), '') AS c_prd,
    CASE WHEN regexp_full_match(trim(sls_cust_id), '[0-9]+') THEN TRY_CAST(trim(sls_cust_id) AS INTEGER) END AS c_cust,
    CASE WHEN regexp_full_match(trim(sls_order_dt), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_order_dt), '%Y%m%d') AS DATE) END AS c_odt,
    CASE WHEN regexp_full_match(trim(sls_quantity), '[0-9]+') THEN TRY_CAST(trim(sls_quantity) AS INTEGER) END AS c_qty,
    TRY_CAST(NULLIF(trim(sls_sales), '') AS DECIMAL(10,2)) AS c_amount,
    abs(TRY_CAST(NULLIF(trim(sls_price), '') AS DECIMAL(10,2))) AS c_price
  FROM crm_sales_details
), r AS (
  SELECT *, CASE WHEN c_amount > 0 THEN c_amount
                 ELSE TRY_CAST(CAST(c_qty AS DECIMAL(20,0)) * c_price AS DECIMAL(10,2)) END AS c_sales
  FROM c
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, load_ts,
       CASE WHEN c_ord IS NULL THEN 'bad_order_number' WHEN c_prd IS NULL THEN 'bad_product_key'
            WHEN c_cust IS NULL THEN 'bad_customer_id' WHEN c_odt IS NULL THEN 'bad_order_date'
            WHEN c_qty IS NULL THEN 'bad_quantity' WHEN c_sales IS NULL THEN 'bad_amount' END AS reason
FROM r
WHERE c_ord IS NULL OR c_prd IS NULL OR c_cust IS NULL OR c_odt IS NULL OR c_qty IS NULL OR c_sales IS NULL
