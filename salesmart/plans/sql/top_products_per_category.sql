WITH rp AS (SELECT * FROM g_report_products_out WHERE product_key IS NOT NULL),
tot AS (SELECT category, sum(total_sales) AS cs FROM rp GROUP BY category),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_key ASC) AS rnk FROM rp
)
SELECT r.category, CAST(r.rnk AS INTEGER) AS rank, r.product_key, r.product_name, r.total_sales,
       CASE WHEN t.cs <> 0 THEN CAST(r.total_sales AS DOUBLE) / CAST(t.cs AS DOUBLE) END AS revenue_share,
       CASE WHEN r.cost IS NOT NULL AND r.total_sales <> 0
            THEN CAST(r.total_sales - r.cost * r.total_quantity AS DOUBLE) / CAST(r.total_sales AS DOUBLE) END AS margin
FROM ranked r LEFT JOIN tot t ON r.category IS NOT DISTINCT FROM t.category
WHERE r.rnk <= 5
