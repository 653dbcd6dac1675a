WITH lines AS (
  SELECT *, upper(sls_ord_num) o, upper(sls_prd_key) p FROM s_sales_ts WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(least(load_ts, sls_order_dt))), date_trunc('month', max(load_ts)), INTERVAL 1 MONTH))::DATE AS known_month
  FROM s_sales_ts
),
known AS (
  SELECT DISTINCT known_month, lines.* EXCLUDE (load_ts)
  FROM lines JOIN months ON load_ts < known_month + INTERVAL 1 MONTH
  QUALIFY load_ts = max(load_ts) OVER (PARTITION BY known_month, o, p)
),
totals AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, known_month, count(*) AS lines, sum(sls_sales) AS sales
  FROM known WHERE date_trunc('month', sls_order_dt) <= known_month GROUP BY ALL
)
SELECT t.*, t.sales - c.sales AS change_since_close
FROM totals t LEFT JOIN totals c ON c.order_month = t.order_month AND c.known_month = t.order_month
