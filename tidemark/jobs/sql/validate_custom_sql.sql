-- Subscription periods that end before they start.
SELECT *, 'Period ends before it starts' AS validation_error FROM subscriptions WHERE NOT (valid_to >= valid_from)
