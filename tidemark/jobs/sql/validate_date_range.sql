-- Order dates outside 1900-01-01 .. 2020-01-01, or NULL.
SELECT order_date,
       CASE WHEN order_date < DATE '1900-01-01' THEN 'Date before minimum: ' || strftime(order_date, '%Y-%m-%d')
            WHEN order_date > DATE '2020-01-01' THEN 'Date after maximum: ' || strftime(order_date, '%Y-%m-%d')
            ELSE 'Date out of range' END AS validation_error
FROM shop_orders
WHERE order_date < DATE '1900-01-01' OR order_date > DATE '2020-01-01' OR order_date IS NULL
