WITH f AS (SELECT * FROM g_fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
q AS (
  SELECT last_day((s + INTERVAL 2 MONTH)::DATE) AS q, s::DATE AS s
  FROM (SELECT unnest(generate_series(date_trunc('quarter', low), high, INTERVAL 3 MONTH)) s FROM (SELECT min(order_date) low, max(order_date) high FROM f))
),
r AS (
  SELECT q, s, customer_key, -epoch(max(order_date)) AS rec, count(DISTINCT upper(order_number)) AS freq, coalesce(sum(sales_amount), 0) AS mon,
         coalesce(sum(sales_amount) FILTER (order_date >= s), 0) AS spent
  FROM f JOIN q ON order_date <= q GROUP BY ALL
),
c AS (
  SELECT q, quantile_disc(rec, [0.2, 0.4, 0.6, 0.8]) cr, quantile_disc(freq, [0.2, 0.4, 0.6, 0.8]) cf, quantile_disc(mon, [0.2, 0.4, 0.6, 0.8]) cm
  FROM r GROUP BY q
),
t AS (
  SELECT q, s, customer_key, spent, 5 - len(list_filter(cr, lambda x: rec > x)) + 1 + len(list_filter(cf, lambda x: freq > x))
         + 1 + len(list_filter(cm, lambda x: mon > x)) AS total
  FROM r JOIN c USING (q)
),
g AS (SELECT *, CASE WHEN total >= 12 THEN 'High' WHEN total >= 7 THEN 'Mid' ELSE 'Low' END AS seg FROM t)
SELECT g.q AS quarter_end, coalesce(p.seg, 'None') AS from_segment, g.seg AS to_segment, count(*) AS customers, sum(g.spent) AS sales
FROM g LEFT JOIN g p ON p.customer_key = g.customer_key AND p.q = g.s - 1
GROUP BY ALL
