-- Customers and order revenue per source of the customer's first tagged visit.
WITH t AS (
    SELECT customer_id, visited_at, visit_id,
           NULLIF(split_part(split_part(page_url, 'utm_source=', 2), '&', 1), '') AS source
    FROM visits_web WHERE customer_id IS NOT NULL
),
ft AS (
    SELECT customer_id, lower(source) AS source FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY visited_at, visit_id) AS rn
        FROM t WHERE source IS NOT NULL
    ) WHERE rn = 1
),
p AS (
    SELECT orderid AS order_id, CAST(CAST(amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount
    FROM payments WHERE status = 'success'
),
fo AS (
    SELECT o.order_date, o.id AS order_id, o.user_id AS customer_id, SUM(p.amount) AS amount
    FROM shop_orders o LEFT JOIN p ON o.id = p.order_id
    GROUP BY 1, 2, 3
),
rev AS (SELECT customer_id, SUM(amount) AS revenue FROM fo WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT ft.source, rev.revenue FROM ft FULL OUTER JOIN rev ON ft.customer_id = rev.customer_id)
SELECT source, COUNT(*) AS customers, CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM j GROUP BY source
