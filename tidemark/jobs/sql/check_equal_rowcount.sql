-- Web and app row counts per customer with their absolute difference.
WITH a AS (SELECT customer_id, COUNT(*) AS count_a FROM visits_web GROUP BY customer_id),
b AS (SELECT customer_id, COUNT(*) AS count_b FROM visits_app GROUP BY customer_id)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.count_a, b.count_b,
       abs(a.count_a - b.count_b) AS diff_count
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
