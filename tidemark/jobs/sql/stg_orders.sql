-- Staged orders: one row per raw row, keys renamed.
SELECT id AS order_id, user_id AS customer_id, order_date, status, _etl_loaded_at
FROM shop_orders
