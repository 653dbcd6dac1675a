WITH c AS (SELECT upper(sls_prd_key) AS product_number, count(*) AS n FROM s_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1)
SELECT product_number, CAST(n AS DOUBLE) AS lines_estimate,
       CAST(n AS DOUBLE) / CAST((SELECT sum(n) FROM c) AS DOUBLE) AS share_estimate
FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
