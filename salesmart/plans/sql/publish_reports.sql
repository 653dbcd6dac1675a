SELECT 'report_customers' AS report_name, count(*) AS row_count FROM g_report_customers_out
UNION ALL SELECT 'report_products', count(*) FROM g_report_products_out
