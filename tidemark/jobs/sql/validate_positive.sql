-- Payment amounts at most zero, or NULL.
SELECT amount, 'Non-positive value found in amount: ' || CAST(amount AS VARCHAR) AS validation_error
FROM payments WHERE amount <= 0 OR amount IS NULL
