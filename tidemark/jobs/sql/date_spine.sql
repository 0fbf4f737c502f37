-- Days from the first order day on or after 2018-01-01 up to 2019-12-31.
SELECT CAST(d AS DATE) AS date_day
FROM range(CAST((SELECT MIN(order_date) FROM shop_orders WHERE order_date >= DATE '2018-01-01') AS TIMESTAMP),
           TIMESTAMP '2020-01-01', INTERVAL 1 DAY) t(d)
