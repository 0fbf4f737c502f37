-- Badly shaped e-mail addresses.
SELECT email, 'Invalid email format: ' || email AS validation_error
FROM customers
WHERE email IS NOT NULL AND (email NOT LIKE '%_@_%.__%' OR email LIKE '%@%@%' OR email LIKE '% %')
