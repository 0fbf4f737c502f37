-- Orders left-joined to their payments.
SELECT o.id, o.user_id, o.order_date, p.orderid, p.amount
FROM shop_orders o LEFT JOIN payments p ON o.id = p.orderid
