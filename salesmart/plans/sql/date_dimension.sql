SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
FROM (
  SELECT CAST(unnest(generate_series(make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM g_dated HAVING min(order_date) IS NOT NULL
)
