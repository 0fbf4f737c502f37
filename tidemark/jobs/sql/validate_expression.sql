-- Successful payments without a positive amount.
SELECT *, 'Bad amount: Expression "amount > 0" is false' AS validation_error
FROM payments WHERE (status = 'success') AND NOT (amount > 0)
