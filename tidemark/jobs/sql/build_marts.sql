-- Row counts of every model after a full build.
WITH spine AS (
    SELECT CAST(d AS DATE) AS date_day FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY) t(d)
),
co AS (SELECT user_id, order_date FROM shop_orders GROUP BY user_id, order_date)
SELECT 'stg_customers' AS model, 'view' AS kind, (SELECT COUNT(*) FROM customers) AS row_count
UNION ALL SELECT 'stg_orders', 'view', (SELECT COUNT(*) FROM shop_orders)
UNION ALL SELECT 'stg_payments', 'view', (SELECT COUNT(*) FROM payments)
UNION ALL SELECT 'orders_pivoted', 'view',
    (SELECT COUNT(*) FROM (SELECT orderid FROM payments WHERE status = 'success' GROUP BY orderid))
UNION ALL SELECT 'dim_customers', 'table', (SELECT COUNT(*) FROM customers)
UNION ALL SELECT 'fct_orders', 'table',
    (SELECT COUNT(*) FROM (SELECT order_date, id, user_id FROM shop_orders GROUP BY ALL))
UNION ALL SELECT 'customer_daily_orders', 'table',
    (SELECT COUNT(*) FROM spine s LEFT JOIN co ON s.date_day = co.order_date)
