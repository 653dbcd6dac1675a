SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines, count(shipping_date) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_ship_days,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order,
       count(*) FILTER (WHERE shipping_date IS NULL) AS missing_ship
FROM g_dated GROUP BY 1
