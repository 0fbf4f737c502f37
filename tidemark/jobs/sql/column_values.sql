-- Five commonest payment methods of successful payments, or 'none'.
WITH c AS (
    SELECT paymentmethod AS value, COUNT(*) AS n_rows FROM payments WHERE status = 'success' GROUP BY 1
),
r AS (
    SELECT value, n_rows, CAST(ROW_NUMBER() OVER (ORDER BY n_rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank
    FROM c
)
SELECT value, n_rows, rank FROM r WHERE rank <= 5
UNION ALL
SELECT 'none', 0, 1 WHERE NOT EXISTS (SELECT 1 FROM c)
