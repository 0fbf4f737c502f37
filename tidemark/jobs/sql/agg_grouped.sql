-- Payment figures per method and status.
SELECT paymentmethod, status, COUNT(*) AS n_rows, COUNT(amount) AS n_amount,
       CAST(SUM(amount) AS BIGINT) AS sum_amount, MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       MIN(created) AS first_created
FROM payments
GROUP BY paymentmethod, status
