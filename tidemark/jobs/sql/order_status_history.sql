-- Intervals during which each order kept one normalised status.
WITH v AS (
    SELECT DISTINCT id, _etl_loaded_at,
           CASE WHEN lower(trim(status)) IN ('placed', 'shipped', 'completed', 'returned', 'return_pending')
                THEN lower(trim(status)) END AS status
    FROM shop_orders
),
l AS (
    SELECT *, LAG(status) OVER w AS prev_status, ROW_NUMBER() OVER w AS rn
    FROM v WINDOW w AS (PARTITION BY id ORDER BY _etl_loaded_at)
),
c AS (SELECT * FROM l WHERE rn = 1 OR status IS DISTINCT FROM prev_status)
SELECT id, status, _etl_loaded_at AS valid_from,
       LEAD(_etl_loaded_at) OVER (PARTITION BY id ORDER BY _etl_loaded_at) AS valid_to,
       LEAD(_etl_loaded_at) OVER (PARTITION BY id ORDER BY _etl_loaded_at) IS NULL AS is_current
FROM c
