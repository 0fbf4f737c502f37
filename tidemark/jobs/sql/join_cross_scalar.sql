-- Orders dated after the latest order date among loads before 2019.
WITH m AS (
    SELECT COALESCE(MAX(order_date), DATE '1900-01-01') AS max_order_date
    FROM shop_orders WHERE _etl_loaded_at < TIMESTAMP '2019-01-01'
)
SELECT o.*, m.max_order_date FROM shop_orders o CROSS JOIN m WHERE o.order_date > m.max_order_date
