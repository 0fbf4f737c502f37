-- Orders without a customer.
SELECT user_id, 'NULL value found in column user_id' AS validation_error FROM shop_orders WHERE user_id IS NULL
