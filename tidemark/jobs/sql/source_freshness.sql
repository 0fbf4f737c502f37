-- Latest load per raw source against 2020-01-02 minus one day.
WITH m AS (
    SELECT 'customers' AS source_table, MAX(_etl_loaded_at) AS most_recent FROM customers
    UNION ALL SELECT 'shop_orders', MAX(_etl_loaded_at) FROM shop_orders
    UNION ALL SELECT 'payments', MAX(_batched_at) FROM payments
)
SELECT source_table, most_recent, TIMESTAMP '2020-01-01 00:00:00' AS threshold,
       COALESCE(most_recent < TIMESTAMP '2020-01-01 00:00:00', false) AS stale
FROM m
