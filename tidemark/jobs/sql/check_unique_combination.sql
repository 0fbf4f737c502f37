-- Repeated (id, _batched_at) pairs of payments.
SELECT id, _batched_at, COUNT(*) AS n_records FROM payments GROUP BY id, _batched_at HAVING COUNT(*) > 1
