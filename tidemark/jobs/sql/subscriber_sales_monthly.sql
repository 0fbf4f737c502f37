WITH o AS (
  SELECT DISTINCT id, user_id, order_date FROM shop_orders
  QUALIFY _etl_loaded_at = max(_etl_loaded_at) OVER (PARTITION BY id)
),
p AS (
  SELECT DISTINCT id, orderid, status, amount FROM payments
  QUALIFY _batched_at = max(_batched_at) OVER (PARTITION BY id)
),
paid AS (SELECT orderid, sum(amount) AS cents FROM p WHERE status = 'success' GROUP BY orderid),
sold AS (
  SELECT DISTINCT o.id, user_id, date_trunc('month', order_date)::DATE AS order_month, lower(plan) AS plan, coalesce(cents, 0) AS cents
  FROM o LEFT JOIN paid ON o.id = paid.orderid
  LEFT JOIN subscriptions s ON s.customer_id = user_id AND valid_from <= order_date AND (valid_to > order_date OR valid_to IS NULL)
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_month, plan, count(DISTINCT user_id) AS customers, count(*) AS orders, (sum(cents) / 100::DECIMAL(4, 0))::DECIMAL(28, 2) AS revenue
FROM sold GROUP BY order_month, plan
