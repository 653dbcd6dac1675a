SELECT upper(order_number) AS order_number, count(*) AS lines, min(customer_key) AS customer_key,
       count(DISTINCT customer_key) AS n_customers, min(order_date) AS order_date,
       CAST(min(shipping_date) - min(order_date) AS INTEGER) AS ship_days,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS DECIMAL(20,2)) AS amount,
       count(DISTINCT product_key) AS n_products,
       count(*) FILTER (WHERE product_key IS NULL OR customer_key IS NULL) AS unmatched_lines
FROM g_fact_sales GROUP BY upper(order_number)
