SELECT f.* FROM g_fact_sales f
WHERE f.customer_key IN (
  SELECT c.customer_key FROM g_dim_customers c
  WHERE upper(trim(c.country)) IN (SELECT upper(trim(country)) FROM role_grants WHERE trim(role) = trim('emea_sales'))
)
