-- Distinct views and logged-in visitors per hour and host.
SELECT date_trunc('hour', visited_at) AS window_start,
       lower(split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)) AS host,
       COUNT(DISTINCT visit_id) AS views, COUNT(DISTINCT customer_id) AS visitors
FROM visits_web
GROUP BY 1, 2
