-- Successful payment dollars per order, one column per payment method.
WITH p AS (
    SELECT orderid AS order_id, paymentmethod AS payment_method,
           CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount
    FROM payments
    WHERE status = 'success'
)
SELECT order_id,
       CAST(SUM(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS payment_method__credit_card,
       CAST(SUM(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS payment_method__coupon,
       CAST(SUM(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS payment_method__bank_transfer,
       CAST(SUM(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS DECIMAL(28, 2)) AS payment_method__gift_card
FROM p
GROUP BY order_id
