-- Orders whose customer is unknown.
SELECT o.user_id,
       'Referential integrity violation: user_id = ' || CAST(o.user_id AS VARCHAR) || ' not found in customers' AS validation_error
FROM shop_orders o
WHERE o.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.user_id)
