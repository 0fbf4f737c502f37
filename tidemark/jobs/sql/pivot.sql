-- Payment rows per status, one count per payment method.
SELECT status,
       CAST(SUM(CASE WHEN paymentmethod = 'credit_card' THEN 1 ELSE 0 END) AS BIGINT) AS credit_card,
       CAST(SUM(CASE WHEN paymentmethod = 'coupon' THEN 1 ELSE 0 END) AS BIGINT) AS coupon,
       CAST(SUM(CASE WHEN paymentmethod = 'bank_transfer' THEN 1 ELSE 0 END) AS BIGINT) AS bank_transfer,
       CAST(SUM(CASE WHEN paymentmethod = 'gift_card' THEN 1 ELSE 0 END) AS BIGINT) AS gift_card,
       CAST(SUM(CASE WHEN paymentmethod = 'store_credit' THEN 1 ELSE 0 END) AS BIGINT) AS store_credit
FROM payments
GROUP BY status
