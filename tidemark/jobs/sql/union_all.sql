-- Customer sightings on web and app.
SELECT customer_id, visited_at AS seen_at FROM visits_web
UNION ALL
SELECT customer_id, occurred_at FROM visits_app
