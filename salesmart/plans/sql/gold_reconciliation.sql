SELECT *, expected IS NOT DISTINCT FROM actual AS ok FROM (
SELECT 'customer_sales' AS "check", CAST((SELECT sum(sales_amount) FROM g_dated) AS DECIMAL(20,2)) AS expected,
       CAST((SELECT sum(total_sales) FROM g_report_customers_out) AS DECIMAL(20,2)) AS actual
UNION ALL SELECT 'product_sales', CAST((SELECT sum(sales_amount) FROM g_dated) AS DECIMAL(20,2)),
       CAST((SELECT sum(total_sales) FROM g_report_products_out) AS DECIMAL(20,2))
UNION ALL SELECT 'customer_orders',
       CAST((SELECT count(*) FROM (SELECT DISTINCT upper(order_number), customer_key FROM g_dated)) AS DECIMAL(20,2)),
       CAST((SELECT sum(total_orders) FROM g_report_customers_out) AS DECIMAL(20,2))
UNION ALL SELECT 'fact_rows', CAST((SELECT count(*) FROM s_sales) AS DECIMAL(20,2)),
       CAST((SELECT count(*) FROM g_fact_sales) AS DECIMAL(20,2))
)
