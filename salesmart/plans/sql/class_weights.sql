WITH c AS (
  SELECT churned, count(*) - CAST(floor(count(*) * 0.25 + 0.5) AS BIGINT) AS n
  FROM g_churn_labels WHERE complete GROUP BY churned
)
SELECT churned, n, CAST((SELECT sum(n) FROM c) AS DOUBLE) / (2.0 * n) AS weight FROM c
