-- Failures of the 15 declared column tests on staged and mart tables.
WITH sc AS (SELECT id AS customer_id FROM customers),
so AS (SELECT id AS order_id, user_id AS customer_id, status FROM shop_orders),
sp AS (SELECT id, orderid AS order_id FROM payments),
dc AS (SELECT c.id AS customer_id FROM customers c),
fo AS (
    SELECT DISTINCT o.order_date, o.id AS order_id, o.user_id AS customer_id FROM shop_orders o
),
t AS (
    SELECT 'unique__stg_customers__customer_id' AS test_name, 'stg_customers' AS model, 'customer_id' AS column_name,
           (SELECT COUNT(*) FROM (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
    UNION ALL SELECT 'not_null__stg_customers__customer_id', 'stg_customers', 'customer_id',
           (SELECT COUNT(*) FROM sc WHERE customer_id IS NULL)
    UNION ALL SELECT 'unique__stg_orders__order_id', 'stg_orders', 'order_id',
           (SELECT COUNT(*) FROM (SELECT order_id FROM so WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null__stg_orders__order_id', 'stg_orders', 'order_id',
           (SELECT COUNT(*) FROM so WHERE order_id IS NULL)
    UNION ALL SELECT 'not_null__stg_orders__customer_id', 'stg_orders', 'customer_id',
           (SELECT COUNT(*) FROM so WHERE customer_id IS NULL)
    UNION ALL SELECT 'relationships__stg_orders__customer_id', 'stg_orders', 'customer_id',
           (SELECT COUNT(*) FROM so WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sc WHERE customer_id IS NOT NULL))
    UNION ALL SELECT 'accepted_values__stg_orders__status', 'stg_orders', 'status',
           (SELECT COUNT(*) FROM so WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'returned', 'return_pending'))
    UNION ALL SELECT 'unique__stg_payments__id', 'stg_payments', 'id',
           (SELECT COUNT(*) FROM (SELECT id FROM sp WHERE id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null__stg_payments__id', 'stg_payments', 'id',
           (SELECT COUNT(*) FROM sp WHERE id IS NULL)
    UNION ALL SELECT 'not_null__stg_payments__order_id', 'stg_payments', 'order_id',
           (SELECT COUNT(*) FROM sp WHERE order_id IS NULL)
    UNION ALL SELECT 'unique__dim_customers__customer_id', 'dim_customers', 'customer_id',
           (SELECT COUNT(*) FROM (SELECT customer_id FROM dc WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null__dim_customers__customer_id', 'dim_customers', 'customer_id',
           (SELECT COUNT(*) FROM dc WHERE customer_id IS NULL)
    UNION ALL SELECT 'unique__fct_orders__order_id', 'fct_orders', 'order_id',
           (SELECT COUNT(*) FROM (SELECT order_id FROM fo WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'not_null__fct_orders__order_id', 'fct_orders', 'order_id',
           (SELECT COUNT(*) FROM fo WHERE order_id IS NULL)
    UNION ALL SELECT 'not_null__fct_orders__customer_id', 'fct_orders', 'customer_id',
           (SELECT COUNT(*) FROM fo WHERE customer_id IS NULL)
)
SELECT test_name, model, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM t
