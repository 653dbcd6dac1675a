WITH cm AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM g_dated WHERE customer_key IS NOT NULL
), first AS (SELECT customer_key, min(m) AS cohort_month FROM cm GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(cm.m) * 12 + month(cm.m)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS month_index,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / CAST(any_value(s.cohort_size) AS DOUBLE) AS retention
FROM cm JOIN first f ON cm.customer_key = f.customer_key JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
