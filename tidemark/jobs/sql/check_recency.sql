-- App versions whose latest event arrived before 2019-12-30.
WITH m AS (SELECT app_version, MAX(received_at) AS most_recent FROM visits_app GROUP BY app_version)
SELECT app_version, most_recent, TIMESTAMP '2019-12-30 00:00:00' AS threshold
FROM m WHERE most_recent < TIMESTAMP '2019-12-30 00:00:00'
