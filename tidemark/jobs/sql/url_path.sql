-- Path of each page URL without leading slash or query.
WITH s AS (
    SELECT visit_id, replace(replace(page_url, 'http://', ''), 'https://', '') AS u
    FROM visits_web
)
SELECT visit_id,
       split_part(right(u, length(u) - COALESCE(NULLIF(strpos(u, '/'), 0), strpos(u, '?') - 1)), '?', 1) AS path
FROM s
