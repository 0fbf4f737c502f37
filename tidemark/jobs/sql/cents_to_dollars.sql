-- Payment amounts in dollars next to the raw cents.
SELECT id, amount, CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount_dollars
FROM payments
