-- Validity intervals of customer records from their loads.
WITH v AS (
    SELECT id, first_name, last_name, email, _etl_loaded_at AS valid_from FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id, _etl_loaded_at ORDER BY email) AS rn FROM customers
    ) WHERE rn = 1
)
SELECT id, first_name, last_name, email, valid_from,
       LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM v
