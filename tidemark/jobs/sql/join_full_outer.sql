-- Web and app row counts per customer, aligned by a full outer join.
WITH w AS (SELECT customer_id, COUNT(*) AS web_rows FROM visits_web GROUP BY customer_id),
a AS (SELECT customer_id, COUNT(*) AS app_rows FROM visits_app GROUP BY customer_id)
SELECT COALESCE(w.customer_id, a.customer_id) AS customer_id, w.web_rows, a.app_rows
FROM w FULL OUTER JOIN a ON w.customer_id = a.customer_id
