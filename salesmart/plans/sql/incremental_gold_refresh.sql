SELECT 'silver' AS layer, 'crm_cust_info' AS table_name, count(*) AS row_count FROM s_customers
UNION ALL SELECT 'silver', 'crm_prd_info', count(*) FROM s_products
UNION ALL SELECT 'silver', 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'silver', 'erp_cust_az12', count(*) FROM s_demographics
UNION ALL SELECT 'silver', 'erp_loc_a101', count(*) FROM s_locations
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', count(*) FROM s_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM g_dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM g_dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM g_fact_sales
