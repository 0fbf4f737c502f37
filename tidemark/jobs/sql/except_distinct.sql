-- Web customers never seen in the app (NULL equals NULL).
SELECT customer_id FROM visits_web
EXCEPT
SELECT customer_id FROM visits_app
