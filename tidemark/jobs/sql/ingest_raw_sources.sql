-- Rows read and rows without a key per declared raw source.
SELECT 'customers' AS source_table, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE id IS NULL) AS rows_missing_key FROM customers
UNION ALL
SELECT 'orders', COUNT(*), COUNT(*) FILTER (WHERE id IS NULL) FROM shop_orders
UNION ALL
SELECT 'payment', COUNT(*), COUNT(*) FILTER (WHERE id IS NULL) FROM payments
