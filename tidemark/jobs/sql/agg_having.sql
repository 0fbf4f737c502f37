-- Customers with more than 100 order rows.
SELECT user_id, COUNT(*) AS n_rows FROM shop_orders GROUP BY user_id HAVING COUNT(*) > 100
