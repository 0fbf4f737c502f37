WITH o AS (
  SELECT DISTINCT id, order_date, store_id FROM shop_orders
  QUALIFY _etl_loaded_at = max(_etl_loaded_at) OVER (PARTITION BY id)
),
p AS (
  SELECT DISTINCT id, orderid, lower(paymentmethod) AS method, status, amount FROM payments
  QUALIFY _batched_at = max(_batched_at) OVER (PARTITION BY id)
),
sold AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, store_id, o.id, method, coalesce(amount, 0)::DECIMAL(28, 2) / 100 AS dollars
  FROM o LEFT JOIN p ON o.id = p.orderid AND p.status = 'success'
),
report AS (
  SELECT order_month, store_id, count(DISTINCT id) AS orders,
    coalesce(sum(dollars) FILTER (method = 'credit_card'), 0)::DECIMAL(28, 2) AS credit_card,
    coalesce(sum(dollars) FILTER (method = 'bank_transfer'), 0)::DECIMAL(28, 2) AS bank_transfer,
    coalesce(sum(dollars) FILTER (method = 'coupon'), 0)::DECIMAL(28, 2) AS coupon,
    coalesce(sum(dollars) FILTER (method = 'gift_card'), 0)::DECIMAL(28, 2) AS gift_card,
    sum(dollars)::DECIMAL(28, 2) AS revenue
  FROM sold GROUP BY order_month, store_id
)
SELECT order_month, store_id, store_name, orders, credit_card, bank_transfer, coupon, gift_card,
  (revenue - credit_card - bank_transfer - coupon - gift_card)::DECIMAL(28, 2) AS other_methods, revenue
FROM report LEFT JOIN stores USING (store_id)
