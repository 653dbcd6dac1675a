WITH b AS (SELECT DISTINCT upper(sls_ord_num) o, upper(sls_prd_key) p FROM s_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT p, count(*) n FROM b GROUP BY p),
t AS (SELECT x.p a, y.p b, count(*) c FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT t.a AS product_a, t.b AS product_b, c AS orders_together, na.n AS orders_a, nb.n AS orders_b, c / na.n AS confidence_ab,
       c / nb.n AS confidence_ba, c * (SELECT count(DISTINCT o) FROM b) / (na.n * nb.n) AS lift
FROM t JOIN n na ON na.p = t.a JOIN n nb ON nb.p = t.b
