-- Page views without agent, URL and load time, columns renamed with prefix and suffix.
SELECT visit_id AS w_visit_id_v, session_id AS w_session_id_v, customer_id AS w_customer_id_v,
       visited_at AS w_visited_at_v, referrer_url AS w_referrer_url_v, duration_ms AS w_duration_ms_v
FROM visits_web
