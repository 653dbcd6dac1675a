WITH y AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year, CAST(sum(f.sales_amount) AS DECIMAL(20,2)) AS sales,
         CAST(sum(f.quantity) AS BIGINT) AS units
  FROM g_dated f LEFT JOIN g_dim_products p ON f.product_key = p.product_key
  GROUP BY 1, 2
)
SELECT a.category, a.year, a.sales, a.units, b.sales AS prior_year_sales,
       CASE WHEN b.sales <> 0 THEN CAST(a.sales AS DOUBLE) / CAST(b.sales AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
