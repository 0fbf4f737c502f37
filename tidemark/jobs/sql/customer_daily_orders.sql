-- Days of 2018-01-01 .. 2018-03-31 left-joined to order counts per customer and day.
WITH spine AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2018-04-01', INTERVAL 1 DAY) t(d)
),
co AS (
    SELECT user_id AS customer_id, order_date, COUNT(*) AS daily_order_count
    FROM shop_orders
    GROUP BY user_id, order_date
)
SELECT md5(COALESCE(CAST(co.customer_id AS VARCHAR), '') || '-' || COALESCE(strftime(s.date_day, '%Y-%m-%d'), '')) AS pkey,
       s.date_day AS order_date, co.customer_id,
       CAST(COALESCE(co.daily_order_count, 0) AS BIGINT) AS daily_order_count
FROM spine s LEFT JOIN co ON s.date_day = co.order_date
