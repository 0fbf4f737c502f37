-- Store count outside 100 .. 1000.
WITH n AS (SELECT COUNT(*) AS total_rows FROM stores)
SELECT total_rows,
       CASE WHEN total_rows < 100 THEN 'Row count below minimum: ' || CAST(total_rows AS VARCHAR) || ' < 100'
            WHEN total_rows > 1000 THEN 'Row count above maximum: ' || CAST(total_rows AS VARCHAR) || ' > 1000' END AS validation_error
FROM n WHERE total_rows < 100 OR total_rows > 1000
