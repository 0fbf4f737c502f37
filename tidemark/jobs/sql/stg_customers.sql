-- Staged customers: one row per raw row, key renamed.
SELECT id AS customer_id, first_name, last_name
FROM customers
