WITH seen AS (
  SELECT DISTINCT customer_id, visited_at::DATE AS day FROM visits_web WHERE customer_id IS NOT NULL
  UNION
  SELECT DISTINCT customer_id, occurred_at::DATE FROM visits_app WHERE customer_id IS NOT NULL
),
days AS (SELECT unnest(generate_series(DATE '2018-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE AS day),
state AS (
  SELECT d.day, s.customer_id, max(s.day) AS latest, min(s.day) AS recent_first,
    max(s.day) FILTER (s.day < d.day) AS before_today
  FROM days d JOIN seen s ON s.day BETWEEN d.day - 28 AND d.day
  GROUP BY d.day, s.customer_id
),
firsts AS (SELECT customer_id, min(day) AS first_day FROM seen GROUP BY customer_id)
SELECT days.day,
  count(*) FILTER (latest = days.day) AS active_1d,
  count(*) FILTER (latest > days.day - 7) AS active_7d,
  count(*) FILTER (latest > days.day - 28) AS active_28d,
  count(*) FILTER (first_day = days.day) AS new_customers,
  count(*) FILTER (latest = days.day AND first_day < days.day AND before_today IS NULL) AS returned,
  count(*) FILTER (latest = days.day - 28) AS lapsed
FROM days LEFT JOIN state USING (day) LEFT JOIN firsts USING (customer_id)
GROUP BY days.day
