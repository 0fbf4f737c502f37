-- Previous visit time per logged-in customer.
SELECT visit_id, customer_id, visited_at,
       LAG(visited_at) OVER (PARTITION BY customer_id ORDER BY visited_at, visit_id) AS previous_visited_at
FROM visits_web
WHERE customer_id IS NOT NULL
