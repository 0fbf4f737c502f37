-- Order facts: successful payment dollars per (order_date, order_id, customer_id), newest first.
WITH o AS (SELECT id AS order_id, user_id AS customer_id, order_date FROM shop_orders),
p AS (
    SELECT orderid AS order_id, CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount
    FROM payments
    WHERE status = 'success'
)
SELECT o.order_date, o.order_id, o.customer_id, CAST(SUM(p.amount) AS DECIMAL(28, 2)) AS amount
FROM o LEFT JOIN p ON o.order_id = p.order_id
GROUP BY o.order_date, o.order_id, o.customer_id
ORDER BY o.order_date DESC NULLS FIRST, o.order_id ASC NULLS LAST, o.customer_id ASC NULLS LAST
