-- Share of an order's cents paid successfully; NULL on a zero or NULL divisor.
WITH s AS (
    SELECT orderid,
           SUM(CASE WHEN status = 'success' THEN amount END) AS success,
           SUM(amount) AS total
    FROM payments
    GROUP BY orderid
)
SELECT orderid, CASE WHEN total = 0 THEN NULL ELSE CAST(success AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM s
