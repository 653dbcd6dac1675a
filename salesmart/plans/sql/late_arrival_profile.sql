WITH l AS (
  SELECT upper(trim(sls_ord_num)) AS ko, upper(trim(sls_prd_key)) AS kp,
         CASE WHEN regexp_full_match(trim(sls_order_dt), '[0-9]{8}') THEN CAST(try_strptime(trim(sls_order_dt), '%Y%m%d') AS DATE) END AS od,
         load_ts
  FROM crm_sales_details
), f AS (SELECT ko, kp, min(load_ts) AS first_ts FROM l GROUP BY ko, kp)
SELECT CAST(date_trunc('month', l.od) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE CAST(l.load_ts AS DATE) - l.od > 7) AS late_lines,
       CAST(max(CAST(l.load_ts AS DATE) - l.od) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE l.load_ts > f.first_ts) AS resent_lines
FROM l LEFT JOIN f ON l.ko IS NOT DISTINCT FROM f.ko AND l.kp IS NOT DISTINCT FROM f.kp
WHERE l.od IS NOT NULL
GROUP BY 1
