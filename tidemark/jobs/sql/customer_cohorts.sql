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
  SELECT user_id, date_trunc('month', order_date)::DATE AS month, coalesce(cents, 0) AS cents,
    date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
  FROM o LEFT JOIN paid ON o.id = paid.orderid
  WHERE user_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM sold GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
  count(DISTINCT user_id) AS customers, cohort_size,
  count(DISTINCT user_id) / cohort_size AS retention, (sum(cents) / 100::DECIMAL(4, 0))::DECIMAL(28, 2) AS revenue
FROM sold JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
