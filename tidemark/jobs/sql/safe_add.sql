-- NULL-safe sum of three columns.
SELECT visit_id, COALESCE(duration_ms, 0) + COALESCE(customer_id, 0) + COALESCE(visit_id, 0) AS total
FROM visits_web
