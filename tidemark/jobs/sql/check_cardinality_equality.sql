-- (value, row count) pairs of order ids and payment order ids found on one side only.
WITH a AS (SELECT id AS value, COUNT(*) AS num_rows FROM shop_orders GROUP BY id),
b AS (SELECT orderid AS value, COUNT(*) AS num_rows FROM payments GROUP BY orderid)
SELECT 'a' AS side, value, num_rows FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b', value, num_rows FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
