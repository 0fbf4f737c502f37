-- Distinct sessions and customers per visit day.
SELECT CAST(visited_at AS DATE) AS visit_day, COUNT(DISTINCT session_id) AS n_sessions,
       COUNT(DISTINCT customer_id) AS n_customers, COUNT(*) AS n_rows
FROM visits_web
GROUP BY 1
