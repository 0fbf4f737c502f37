-- Payments whose order id is unknown.
SELECT p.* FROM payments p
WHERE p.orderid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.orderid)
