-- Customer dimension over order-payment pairs of any payment status.
WITH c AS (SELECT id AS customer_id, first_name, last_name FROM customers),
o AS (SELECT id AS order_id, user_id AS customer_id, order_date FROM shop_orders),
p AS (SELECT orderid AS order_id, CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount FROM payments),
pairs AS (
    SELECT o.customer_id, o.order_id, o.order_date, p.amount
    FROM o LEFT JOIN p ON o.order_id = p.order_id
),
per_customer AS (
    SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS most_recent_order_date,
           COUNT(order_id) AS number_of_orders, SUM(amount) AS lifetime_value
    FROM pairs
    GROUP BY customer_id
)
SELECT c.customer_id, c.first_name, c.last_name, pc.first_order_date, pc.most_recent_order_date,
       CAST(COALESCE(pc.number_of_orders, 0) AS BIGINT) AS number_of_orders,
       CAST(COALESCE(pc.lifetime_value, 0) AS DECIMAL(28, 2)) AS lifetime_value
FROM c LEFT JOIN per_customer pc ON c.customer_id = pc.customer_id
