SELECT * FROM s_sales_ts
