WITH per_day AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id, cst_create_date
      ORDER BY cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
               cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
    FROM s_customer_versions WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
  ) WHERE rn = 1
)
SELECT cst_id, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       CAST(row_number() OVER w AS INTEGER) AS version,
       lead(cst_create_date) OVER w IS NULL AS is_current,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
FROM per_day
WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date)
