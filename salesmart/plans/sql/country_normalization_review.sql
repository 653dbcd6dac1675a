SELECT cntry AS raw_value,
       any_value(CASE upper(trim(cntry))
         WHEN 'DE' THEN 'Germany' WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
         WHEN 'AU' THEN 'Australia' WHEN 'AUS' THEN 'Australia' WHEN 'GB' THEN 'United Kingdom'
         WHEN 'UK' THEN 'United Kingdom' WHEN 'FR' THEN 'France' WHEN 'CA' THEN 'Canada'
         ELSE NULLIF(trim(cntry), '') END) AS clean_value,
       count(*) AS row_count,
       count(DISTINCT NULLIF(replace(trim(cid), '-', ''), '')) AS customer_count
FROM erp_loc_a101 GROUP BY cntry
