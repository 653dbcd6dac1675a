WITH rc AS (
  SELECT r.*, c.country FROM g_report_customers_out r
  LEFT JOIN g_dim_customers c ON r.customer_key = c.customer_key
  WHERE r.customer_key IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_sales DESC NULLS LAST, customer_key ASC) AS rnk FROM rc
)
SELECT country, CAST(rnk AS INTEGER) AS rank, customer_key, customer_name, total_sales, customer_segment
FROM ranked WHERE rnk <= 10
