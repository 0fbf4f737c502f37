-- Subscription plan and dates as (field_name, value) rows.
SELECT subscription_id, customer_id, 'plan' AS field_name, plan AS value FROM subscriptions
UNION ALL
SELECT subscription_id, customer_id, 'valid_from', strftime(valid_from, '%Y-%m-%d') FROM subscriptions
UNION ALL
SELECT subscription_id, customer_id, 'valid_to', strftime(valid_to, '%Y-%m-%d') FROM subscriptions
