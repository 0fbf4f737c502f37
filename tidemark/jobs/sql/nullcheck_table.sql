-- Customers with empty strings as NULL.
SELECT id, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name, NULLIF(email, '') AS email,
       lat, lon, created_at, _etl_loaded_at
FROM customers
