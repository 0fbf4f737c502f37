-- Payments with an amount outside 0 .. 1000000.
SELECT * FROM payments WHERE NOT (amount >= 0 AND amount <= 1000000)
