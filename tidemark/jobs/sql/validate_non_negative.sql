-- Negative payment amounts.
SELECT amount, 'Negative value found in amount: ' || CAST(amount AS VARCHAR) AS validation_error
FROM payments WHERE amount < 0
