-- Orders loaded within one day before the latest load.
WITH m AS (SELECT COALESCE(MAX(_etl_loaded_at), TIMESTAMP '1900-01-01') AS latest FROM shop_orders)
SELECT o.id, o._etl_loaded_at FROM shop_orders o, m
WHERE o._etl_loaded_at >= m.latest - INTERVAL 1 DAY AND o._etl_loaded_at <= m.latest
