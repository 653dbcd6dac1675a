WITH v AS (SELECT * FROM s_customer_versions WHERE cst_id IS NOT NULL),
stats AS (
  SELECT cst_id, count(*) AS raw_rows,
    list_filter([
      CASE WHEN count(DISTINCT cst_create_date) + max(CASE WHEN cst_create_date IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_create_date' END,
      CASE WHEN count(DISTINCT cst_firstname) + max(CASE WHEN cst_firstname IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_firstname' END,
      CASE WHEN count(DISTINCT cst_gndr) + max(CASE WHEN cst_gndr IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_gndr' END,
      CASE WHEN count(DISTINCT cst_key) + max(CASE WHEN cst_key IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_key' END,
      CASE WHEN count(DISTINCT cst_lastname) + max(CASE WHEN cst_lastname IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_lastname' END,
      CASE WHEN count(DISTINCT cst_marital_status) + max(CASE WHEN cst_marital_status IS NULL THEN 1 ELSE 0 END) > 1 THEN 'cst_marital_status' END
    ], lambda x: x IS NOT NULL) AS conflicting_columns
  FROM v GROUP BY cst_id HAVING count(*) > 1
), d AS (SELECT cst_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM v) GROUP BY cst_id)
SELECT s.cst_id, s.raw_rows, d.distinct_rows, k.cst_create_date AS kept_create_date, s.conflicting_columns
FROM stats s JOIN d ON s.cst_id = d.cst_id JOIN s_customers k ON k.cst_id = s.cst_id
