-- Orders without a successful payment before the second day after their date, from the current rows.
WITH o AS (
    SELECT * FROM shop_orders QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY _etl_loaded_at DESC) = 1
), p AS (
    SELECT * FROM payments QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY _batched_at DESC) = 1
), tried AS (
    SELECT orderid, MIN(created) FILTER (status = 'success') AS paid_at, COUNT(*) FILTER (status = 'fail') AS failed
    FROM p GROUP BY orderid
)
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, tried.paid_at, COALESCE(tried.failed, 0) AS failed_attempts
FROM o LEFT JOIN tried ON tried.orderid = o.id
WHERE o.order_date IS NOT NULL AND NOT COALESCE(tried.paid_at < CAST(o.order_date AS TIMESTAMP) + INTERVAL 2 DAY, FALSE)
