-- Quality report of the orders table with a summary row.
WITH s AS (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user,
           COUNT(*) FILTER (WHERE status IS NULL) AS null_status,
           MIN(order_date) AS d_min, MAX(order_date) AS d_max,
           COUNT(*) FILTER (WHERE order_date > DATE '2020-01-01') AS d_future
    FROM shop_orders
),
dup AS (SELECT COUNT(*) AS dups FROM (SELECT id FROM shop_orders GROUP BY id HAVING COUNT(*) > 1)),
checks AS (
    SELECT 1 AS pos, 'row_count' AS check_name, CAST(n AS DOUBLE) AS metric,
           CASE WHEN n > 0 THEN 'pass' ELSE 'error' END AS outcome, n > 0 AS counts_as_pass FROM s
    UNION ALL
    SELECT 2, 'null:user_id', CAST(null_user AS DOUBLE),
           CASE WHEN null_user = 0 THEN 'pass' WHEN CAST(null_user AS DOUBLE) / n < 0.05 THEN 'warn' ELSE 'error' END,
           NOT (null_user > 0 AND CAST(null_user AS DOUBLE) / n >= 0.05) FROM s
    UNION ALL
    SELECT 3, 'null:status', CAST(null_status AS DOUBLE),
           CASE WHEN null_status = 0 THEN 'pass' WHEN CAST(null_status AS DOUBLE) / n < 0.05 THEN 'warn' ELSE 'error' END,
           NOT (null_status > 0 AND CAST(null_status AS DOUBLE) / n >= 0.05) FROM s
    UNION ALL
    SELECT 4, 'duplicate:id', CAST(dups AS DOUBLE), CASE WHEN dups > 0 THEN 'warn' ELSE 'pass' END, dups = 0 FROM dup
    UNION ALL
    SELECT 5, 'date_range:order_date', CAST(date_diff('day', d_min, d_max) AS DOUBLE),
           CASE WHEN d_future > 0 THEN 'warn' ELSE 'pass' END, true FROM s
)
SELECT check_name, metric, outcome FROM checks
UNION ALL
SELECT 'summary',
       CAST(COUNT(*) FILTER (WHERE counts_as_pass) AS DOUBLE) * 100 / COUNT(*),
       CASE WHEN COUNT(*) FILTER (WHERE outcome = 'error') > 0 THEN 'error'
            WHEN COUNT(*) FILTER (WHERE outcome = 'warn') > 0 THEN 'warn' ELSE 'pass' END
FROM checks
