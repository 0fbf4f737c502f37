-- Stored rows of the accepted-status check on orders.
SELECT status,
       'Invalid value in status: ' || status || '. Accepted values are: placed, shipped, completed, returned, return_pending' AS validation_error
FROM shop_orders
WHERE status NOT IN ('placed', 'shipped', 'completed', 'returned', 'return_pending') OR status IS NULL
