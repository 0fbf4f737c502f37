-- One row per page view.
SELECT DISTINCT * FROM visits_web
