-- Latest load of each order with a normalised status.
WITH l AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY _etl_loaded_at DESC) AS rn FROM shop_orders
    ) WHERE rn = 1
)
SELECT id, user_id, order_date,
       CASE WHEN lower(trim(status)) IN ('placed', 'shipped', 'completed', 'returned', 'return_pending')
            THEN lower(trim(status)) END AS status,
       COALESCE(lower(trim(status)) IN ('placed', 'shipped', 'completed', 'returned', 'return_pending'), false) AS status_valid,
       store_id, _etl_loaded_at
FROM l
