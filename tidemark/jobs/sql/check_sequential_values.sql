-- App events whose id does not follow the previous event id of the customer.
WITH w AS (
    SELECT customer_id, event_id, LAG(event_id) OVER (PARTITION BY customer_id ORDER BY event_id) AS previous_event_id
    FROM visits_app
)
SELECT * FROM w WHERE NOT (event_id = previous_event_id + 1)
