-- Ten equal buckets of 0..100000 cents; 0 below, 11 from the maximum up.
SELECT id, amount,
       CAST(CASE WHEN amount IS NULL THEN NULL
                 WHEN amount < 0 THEN 0
                 WHEN amount >= 100000 THEN 11
                 ELSE floor(amount / 10000) + 1 END AS BIGINT) AS bucket
FROM payments
