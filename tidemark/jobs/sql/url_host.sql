-- Host of each page URL.
SELECT visit_id,
       split_part(split_part(replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS host
FROM visits_web
