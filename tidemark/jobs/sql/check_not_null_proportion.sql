-- Visit days where under 55% of views have a referrer.
WITH d AS (
    SELECT CAST(visited_at AS DATE) AS visit_day, CAST(COUNT(referrer_url) AS DOUBLE) / COUNT(*) AS not_null_proportion
    FROM visits_web GROUP BY 1
)
SELECT * FROM d WHERE not_null_proportion < 0.55 OR not_null_proportion > 1
