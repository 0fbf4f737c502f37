-- Successful card or coupon payments with a non-negative amount and a known order.
SELECT * FROM payments
WHERE (status = 'success' OR status ILIKE 'succ%')
  AND amount >= 0
  AND paymentmethod IN ('credit_card', 'coupon')
  AND NOT (id LIKE '%0000')
  AND orderid IS NOT NULL
