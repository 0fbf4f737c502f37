-- Repeated payment ids.
SELECT id, COUNT(*) AS duplicate_count, 'Duplicate value found: ' || CAST(id AS VARCHAR) AS validation_error
FROM payments WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
