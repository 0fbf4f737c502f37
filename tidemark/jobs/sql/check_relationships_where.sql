-- Store ids of non-cancelled orders missing from stores opened by 2019-12-31.
SELECT o.store_id AS id, CAST(NULL AS BIGINT) AS right_id
FROM shop_orders o
WHERE o.status <> 'cancelled' AND o.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.opened_on <= DATE '2019-12-31' AND s.store_id = o.store_id)
