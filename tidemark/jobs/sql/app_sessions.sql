WITH events AS (SELECT DISTINCT event_id, device_id, customer_id, occurred_at FROM visits_app),
logins AS (
  SELECT device_id, logged_in_at, max_by(customer_id, login_id) AS login_customer
  FROM app_logins GROUP BY device_id, logged_in_at
),
seen AS (
  SELECT customer_id, visited_at AS moment, 1 AS web
  FROM (SELECT DISTINCT visit_id, customer_id, visited_at FROM visits_web)
  UNION ALL
  SELECT coalesce(e.customer_id, l.login_customer), e.occurred_at, 0
  FROM events e ASOF LEFT JOIN logins l ON e.device_id = l.device_id AND e.occurred_at >= l.logged_in_at
),
marked AS (
  SELECT *, coalesce(moment > lag(moment) OVER w + INTERVAL 30 MINUTE, TRUE) AS starts
  FROM seen WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY moment)
),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY customer_id ORDER BY moment) AS session FROM marked)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end,
  sum(web)::BIGINT AS web_views, sum(1 - web)::BIGINT AS app_events
FROM numbered
GROUP BY customer_id, session
