-- Latest load of each order.
SELECT id, user_id, order_date, status, store_id, _etl_loaded_at
FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY _etl_loaded_at DESC) AS rn FROM shop_orders
)
WHERE rn = 1
