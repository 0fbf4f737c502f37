-- The first 100 order rows by id and load time.
SELECT * FROM shop_orders ORDER BY id, _etl_loaded_at LIMIT 100
