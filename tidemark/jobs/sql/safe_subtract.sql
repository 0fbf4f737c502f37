-- NULL-safe difference: fee minus a customer-derived number minus zero.
SELECT subscription_id, CAST(COALESCE(fee_cents, 0) - COALESCE(customer_id % 1000, 0) - 0 AS BIGINT) AS diff
FROM subscriptions
