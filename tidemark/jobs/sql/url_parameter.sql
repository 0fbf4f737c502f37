-- Raw values of three query parameters.
SELECT visit_id,
       NULLIF(split_part(split_part(page_url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       NULLIF(split_part(split_part(page_url, 'utm_medium=', 2), '&', 1), '') AS utm_medium,
       NULLIF(split_part(split_part(page_url, 'id=', 2), '&', 1), '') AS id_param
FROM visits_web
