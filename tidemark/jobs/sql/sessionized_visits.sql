-- Sessions of logged-in page views split by more than 30 minutes of inactivity.
WITH v AS (
    SELECT DISTINCT customer_id, visit_id, visited_at, page_url FROM visits_web WHERE customer_id IS NOT NULL
),
l AS (
    SELECT *, LAG(visited_at) OVER (PARTITION BY customer_id ORDER BY visited_at, visit_id) AS prev_at FROM v
),
f AS (
    SELECT *, CASE WHEN prev_at IS NULL OR visited_at > prev_at + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
    FROM l
),
s AS (
    SELECT *, SUM(is_start) OVER (PARTITION BY customer_id ORDER BY visited_at, visit_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
    FROM f
)
SELECT customer_id, MIN(visited_at) AS session_start, MAX(visited_at) AS session_end, COUNT(*) AS views,
       MAX(CASE WHEN is_start = 1 THEN lower(split_part(split_part(replace(replace(replace(page_url,
           'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1)) END) AS landing_host
FROM s
GROUP BY customer_id, sn
