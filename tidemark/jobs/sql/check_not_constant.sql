-- Customers whose views all carry one user agent.
SELECT customer_id, CAST(1 AS BIGINT) AS filler_column_count
FROM visits_web GROUP BY customer_id HAVING COUNT(DISTINCT user_agent) = 1
