-- Successful dollars per order over the latest version of each payment.
WITH l AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY _batched_at DESC) AS rn FROM payments
    ) WHERE rn = 1
)
SELECT orderid, CAST(SUM(CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS success_amount,
       COUNT(*) AS n_payments
FROM l WHERE status = 'success' AND orderid IS NOT NULL
GROUP BY orderid
