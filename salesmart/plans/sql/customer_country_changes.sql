WITH loc AS (
  SELECT upper(cid) AS customer_number, cid, cntry AS country FROM s_locations WHERE cid IS NOT NULL
), per AS (
  SELECT customer_number, count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS countries,
         count(*) AS location_rows
  FROM loc GROUP BY customer_number
)
SELECT l.customer_number, l.cid, l.country, p.countries, p.location_rows
FROM loc l JOIN per p ON l.customer_number = p.customer_number
WHERE p.countries > 1
