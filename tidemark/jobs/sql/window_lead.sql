-- Next subscription start per customer and a last-period flag.
SELECT subscription_id, customer_id, valid_from, valid_to,
       LEAD(valid_from) OVER w AS next_valid_from,
       LEAD(1) OVER w IS NULL AS is_last
FROM subscriptions
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from ASC NULLS LAST, valid_to ASC NULLS LAST, subscription_id)
