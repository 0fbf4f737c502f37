-- Sessions with no logged-in view.
SELECT session_id, COUNT(customer_id) AS n_filled FROM visits_web GROUP BY session_id HAVING COUNT(customer_id) = 0
