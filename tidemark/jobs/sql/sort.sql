-- Orders numbered newest first (NULL dates first), then by id and load time.
SELECT ROW_NUMBER() OVER (ORDER BY order_date DESC NULLS FIRST, id ASC, _etl_loaded_at ASC) AS row_pos,
       id, order_date, _etl_loaded_at
FROM shop_orders
