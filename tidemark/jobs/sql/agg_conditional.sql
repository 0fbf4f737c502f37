-- Conditional sums and counts per order.
SELECT orderid,
       CAST(SUM(CASE WHEN status = 'success' THEN amount ELSE 0 END) AS BIGINT) AS success_cents,
       COUNT(*) FILTER (WHERE status = 'fail') AS fail_rows,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount_rows
FROM payments
GROUP BY orderid
