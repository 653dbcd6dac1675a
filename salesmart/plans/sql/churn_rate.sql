SELECT count(*) AS customers, CAST(coalesce(sum(churned), 0) AS BIGINT) AS churned,
       CAST(round(100.0 * coalesce(sum(churned), 0) / count(*), 1) AS DOUBLE) AS churn_rate_pct,
       count(*) FILTER (WHERE NOT complete) AS dropped
FROM g_churn_labels
