-- First names that are blank after trimming.
SELECT first_name FROM customers WHERE trim(first_name) = ''
