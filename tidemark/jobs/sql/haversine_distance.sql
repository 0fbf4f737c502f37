-- Great-circle distance from the ordering customer's home to the order's store.
WITH j AS (
    SELECT o.id AS order_id, o.user_id AS customer_id, o.store_id,
           radians(c.lat) AS p1, radians(c.lon) AS l1, radians(s.lat) AS p2, radians(s.lon) AS l2
    FROM shop_orders o
    JOIN customers c ON o.user_id = c.id
    JOIN stores s ON o.store_id = s.store_id
),
d AS (
    SELECT order_id, customer_id, store_id,
           2 * 3961 * asin(sqrt(pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin((l2 - l1) / 2), 2))) AS distance_mi
    FROM j
)
SELECT order_id, customer_id, store_id, distance_mi, distance_mi * 1.60934 AS distance_km
FROM d
