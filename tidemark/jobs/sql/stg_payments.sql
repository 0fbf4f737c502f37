-- Staged payments: cents to dollars, columns renamed, no filter.
SELECT CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount,
       created, id, orderid AS order_id, paymentmethod AS payment_method, status, _batched_at
FROM payments
