SELECT 'dim_customers' AS table_name, count(*) AS row_count, min(customer_key) AS min_key, max(customer_key) AS max_key,
       count(DISTINCT customer_key) AS distinct_keys,
       count(*) = 0 OR (min(customer_key) = 1 AND max(customer_key) = count(*) AND count(DISTINCT customer_key) = count(*)) AS dense,
       (SELECT count(*) FROM (SELECT customer_id FROM g_dim_customers GROUP BY customer_id HAVING count(*) > 1)) AS shared_natural_keys
FROM g_dim_customers
UNION ALL
SELECT 'dim_products', count(*), min(product_key), max(product_key), count(DISTINCT product_key),
       count(*) = 0 OR (min(product_key) = 1 AND max(product_key) = count(*) AND count(DISTINCT product_key) = count(*)),
       (SELECT count(*) FROM (SELECT upper(product_number) FROM g_dim_products GROUP BY upper(product_number) HAVING count(*) > 1))
FROM g_dim_products
