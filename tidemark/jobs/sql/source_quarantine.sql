WITH o AS (
  SELECT *, list_filter([
    CASE WHEN order_date IS NULL OR order_date < DATE '1900-01-01' OR order_date > DATE '2020-01-01' THEN 'order_date_range' END,
    CASE WHEN status IS NULL OR status NOT IN ('placed', 'shipped', 'completed', 'returned', 'return_pending') THEN 'status_invalid' END,
    CASE WHEN user_id IS NULL THEN 'user_id_null' END,
    CASE WHEN NOT EXISTS (FROM customers c WHERE c.id = user_id) AND user_id IS NOT NULL THEN 'user_id_unknown' END
  ], lambda rule: rule IS NOT NULL) AS rules
  FROM shop_orders
),
p AS (
  SELECT *, CASE WHEN orderid IS NULL THEN 'orderid_null'
    WHEN NOT EXISTS (FROM o WHERE o.id = orderid AND len(rules) = 0) THEN 'orderid_unknown' END AS rule
  FROM payments
)
SELECT 'shop_orders' AS source_table, id::VARCHAR AS record_id, _etl_loaded_at AS loaded_at,
  max(array_to_string(rules, ',')) AS failed_rules, count(*) AS copies
FROM o WHERE len(rules) > 0 GROUP BY id, _etl_loaded_at
UNION ALL
SELECT 'payments', id, _batched_at, max(rule), count(*) FROM p WHERE rule IS NOT NULL GROUP BY id, _batched_at
