WITH monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sum(sales_amount) AS s,
         count(DISTINCT upper(order_number)) AS o
  FROM g_dated GROUP BY 1
), grid AS (
  SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM monthly HAVING min(m) IS NOT NULL
), filled AS (
  SELECT CAST(year(g.m) AS INTEGER) AS year, CAST(month(g.m) AS INTEGER) AS month,
         CAST(coalesce(monthly.s, 0) AS DECIMAL(20,2)) AS sales, CAST(coalesce(monthly.o, 0) AS BIGINT) AS orders
  FROM grid g LEFT JOIN monthly ON g.m = monthly.m
), w AS (
  SELECT year, month, sales, orders,
         CAST(sum(sales) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_sales,
         lag(sales, 1) OVER (ORDER BY year, month) AS prior_month_sales,
         lag(sales, 12) OVER (ORDER BY year, month) AS prior_year_sales
  FROM filled
)
SELECT *,
       CASE WHEN prior_month_sales <> 0 THEN CAST(sales AS DOUBLE) / CAST(prior_month_sales AS DOUBLE) - 1 END AS mom_growth,
       CASE WHEN prior_year_sales <> 0 THEN CAST(sales AS DOUBLE) / CAST(prior_year_sales AS DOUBLE) - 1 END AS yoy_growth
FROM w
