-- Click order numbers that cannot be read or collide after integer reading.
WITH t AS (
    SELECT order_no, count(*) AS rows,
        CASE WHEN regexp_matches(order_no, '^[+-]?[0-9]+$') THEN TRY_CAST(order_no AS BIGINT) END AS order_value
    FROM order_clicks GROUP BY order_no
),
shared AS (SELECT order_value FROM t WHERE order_value IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT order_no, order_value, 'collision' AS problem, rows FROM t WHERE order_value IN (SELECT order_value FROM shared)
UNION ALL
SELECT order_no, order_value, 'unreadable', rows FROM t WHERE order_value IS NULL
