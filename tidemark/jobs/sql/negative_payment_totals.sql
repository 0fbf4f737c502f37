-- Orders whose payments of any status sum below zero.
SELECT orderid AS order_id,
       CAST(SUM(CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS total_amount
FROM payments
GROUP BY orderid
HAVING SUM(amount) < 0
