-- App rows must be fewer than web rows per customer.
WITH a AS (SELECT customer_id, COUNT(*) AS count_a FROM visits_app GROUP BY customer_id),
b AS (SELECT customer_id, COUNT(*) AS count_b FROM visits_web GROUP BY customer_id)
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.count_a, b.count_b,
       CAST(CASE WHEN a.count_a > b.count_b THEN a.count_a - b.count_b
                 WHEN a.count_a = b.count_b THEN 1
                 WHEN a.count_a < b.count_b THEN 0 END AS BIGINT) AS row_count_delta
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
