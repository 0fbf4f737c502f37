-- Numbers 1..n, n the number of distinct order ids.
SELECT CAST(range AS BIGINT) AS generated_number
FROM range(1, (SELECT COUNT(DISTINCT id) FROM shop_orders) + 1)
