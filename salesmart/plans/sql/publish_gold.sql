SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM g_dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM g_dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM g_fact_sales
