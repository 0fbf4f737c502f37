-- Forbidden payment statuses that occur.
SELECT DISTINCT status AS value_field FROM payments WHERE status IN ('pending', 'SUCCESS')
