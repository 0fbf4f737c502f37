-- Store names as safe lower-case identifiers.
SELECT store_id,
       COALESCE(regexp_replace(regexp_replace(regexp_replace(lower(store_name), '[ -]+', '_', 'g'),
                                              '[^a-z0-9_]+', '', 'g'), '^([0-9])', '_\1'), '') AS slug
FROM stores
