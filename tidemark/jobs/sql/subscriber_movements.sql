WITH days AS (SELECT unnest(generate_series(DATE '2017-12-31', DATE '2019-12-31', INTERVAL 1 DAY))::DATE AS day),
active AS (
  SELECT DISTINCT day, lower(plan) AS plan, customer_id
  FROM days JOIN subscriptions ON valid_from <= day AND (valid_to > day OR valid_to IS NULL)
),
moved AS (
  SELECT day, plan, count(*) AS subscribers,
    count(*) FILTER (NOT EXISTS (FROM active b WHERE b.day = a.day - 1 AND b.plan = a.plan AND b.customer_id = a.customer_id)) AS started
  FROM active a GROUP BY day, plan
),
gone AS (
  SELECT day + 1 AS day, plan, count(*) AS ended FROM active a
  WHERE NOT EXISTS (FROM active b WHERE b.day = a.day + 1 AND b.plan = a.plan AND b.customer_id = a.customer_id)
  GROUP BY day, plan
)
SELECT day, plan, coalesce(subscribers, 0) AS subscribers, coalesce(started, 0) AS started, coalesce(ended, 0) AS ended
FROM days CROSS JOIN (SELECT DISTINCT lower(plan) AS plan FROM subscriptions)
LEFT JOIN moved USING (day, plan) LEFT JOIN gone USING (day, plan)
WHERE day >= DATE '2018-01-01'
