-- Failures and outcome of the orders check suite.
WITH f AS (
    SELECT 'validate_unique' AS check_name,
           (SELECT COUNT(*) FROM (SELECT id FROM shop_orders WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)) AS failures,
           'error' AS severity
    UNION ALL SELECT 'validate_referential_integrity',
           (SELECT COUNT(*) FROM shop_orders o WHERE o.user_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = o.user_id)), 'error'
    UNION ALL SELECT 'validate_date_range',
           (SELECT COUNT(*) FROM shop_orders WHERE order_date < DATE '1900-01-01' OR order_date > DATE '2020-01-01'
              OR order_date IS NULL), 'error'
    UNION ALL SELECT 'validate_accepted_values',
           (SELECT COUNT(*) FROM shop_orders WHERE status NOT IN ('placed', 'shipped', 'completed', 'returned', 'return_pending')
              OR status IS NULL), 'warn'
    UNION ALL SELECT 'validate_not_null', (SELECT COUNT(*) FROM shop_orders WHERE user_id IS NULL), 'error'
)
SELECT check_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN check_name = 'validate_not_null' THEN CASE WHEN failures > 100 THEN 'error' ELSE 'warn' END
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'error' END AS outcome
FROM f
