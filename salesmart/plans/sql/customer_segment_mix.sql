WITH cells AS (
  SELECT c.country, r.customer_segment, r.age_group, count(*) AS customers,
         CAST(sum(r.total_sales) AS DECIMAL(20,2)) AS total_sales
  FROM g_report_customers_out r LEFT JOIN g_dim_customers c ON r.customer_key = c.customer_key
  WHERE r.customer_key IS NOT NULL
  GROUP BY c.country, r.customer_segment, r.age_group
)
SELECT *, CAST(customers AS DOUBLE) / CAST(sum(customers) OVER (PARTITION BY country) AS DOUBLE) AS customer_share
FROM cells
