-- Orders with lower-case column names.
SELECT id, user_id, order_date, status, store_id, _etl_loaded_at FROM shop_orders
