-- The raw orders source in its declared columns.
SELECT id, user_id, order_date, status, _etl_loaded_at FROM shop_orders
