-- Statistics of the orders table.
WITH n AS (SELECT COUNT(*) AS row_count FROM shop_orders)
SELECT 'shop_orders' AS table_name, row_count, CAST(6 AS INTEGER) AS column_count,
       'id (bigint), user_id (bigint), order_date (date), status (string), store_id (bigint), _etl_loaded_at (timestamp_ntz)' AS column_list,
       CAST(row_count * 6 * 100 AS DOUBLE) / 1048576 AS estimated_size_mb,
       CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < 1000 THEN 'small' ELSE 'ok' END AS status
FROM n
