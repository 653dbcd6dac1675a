WITH cm AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m, sum(sales_amount) AS s
  FROM g_dated WHERE customer_key IS NOT NULL GROUP BY 1, 2
), first AS (SELECT customer_key, min(m) AS fm FROM cm GROUP BY customer_key)
SELECT cm.m AS month, count(*) FILTER (WHERE cm.m = f.fm) AS new_customers,
       count(*) FILTER (WHERE cm.m <> f.fm) AS returning_customers,
       CAST(sum(CASE WHEN cm.m = f.fm THEN cm.s END) AS DECIMAL(20,2)) AS new_sales,
       CAST(sum(CASE WHEN cm.m <> f.fm THEN cm.s END) AS DECIMAL(20,2)) AS returning_sales
FROM cm JOIN first f ON cm.customer_key = f.customer_key
GROUP BY cm.m
