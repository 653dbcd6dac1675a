WITH c AS (SELECT upper(cst_key) k, cst_gndr g FROM s_customers WHERE cst_key <> ''),
d AS (SELECT upper(cid) k, gen g, bdate FROM s_demographics WHERE cid <> ''),
l AS (SELECT upper(cid) k FROM s_locations WHERE cid <> ''),
r AS (
  SELECT k AS customer_number, (SELECT count(*) FROM c WHERE c.k = n.k) AS crm_rows, (SELECT count(*) FROM d WHERE d.k = n.k) AS demographic_rows,
         (SELECT count(*) FROM l WHERE l.k = n.k) AS location_rows,
         k IN (SELECT c.k FROM c JOIN d USING (k) WHERE (c.g, d.g) IN (('Male', 'Female'), ('Female', 'Male'))) AS gender_conflict,
         (SELECT count(DISTINCT bdate) FROM d WHERE d.k = n.k) AS birthdates
  FROM (SELECT k FROM c UNION SELECT k FROM d UNION SELECT k FROM l) n
)
SELECT * FROM r WHERE crm_rows * demographic_rows * location_rows = 0 OR gender_conflict OR birthdates > 1
