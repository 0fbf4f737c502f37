-- MD5 key of (user_id, order_date, status) with NULL as the empty string.
SELECT id,
       md5(COALESCE(CAST(user_id AS VARCHAR), '') || '-' || COALESCE(strftime(order_date, '%Y-%m-%d'), '')
           || '-' || COALESCE(status, '')) AS order_key
FROM shop_orders
