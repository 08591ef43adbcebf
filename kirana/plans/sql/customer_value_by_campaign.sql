-- Customers by the campaign of their first order, with the margin of all their orders.
WITH booked AS (
    SELECT CASE WHEN regexp_matches(order_no, '^[+-]?[0-9]+$') THEN TRY_CAST(order_no AS BIGINT) END AS number,
           order_booked_date, customer_id, utm_campaign
    FROM order_clicks WHERE order_booked_date IS NOT NULL
),
orders AS (
    SELECT * FROM booked WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY order_booked_date, customer_id, utm_campaign NULLS LAST) = 1
),
first_orders AS (
    SELECT customer_id, CASE WHEN length(utm_campaign) >= 4 THEN utm_campaign ELSE 'unknown' END AS utm_campaign
    FROM orders QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_booked_date, number) = 1
),
lines AS (
    SELECT DISTINCT line_id, CASE WHEN regexp_matches(order_no, '^[+-]?[0-9]+$') THEN TRY_CAST(order_no AS BIGINT) END AS number,
           CASE WHEN return_flag = 0 THEN tax_excl_incl_ship_cod - total_cp_actual ELSE 0 END - freight_total AS cm
    FROM margin_lines WHERE tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
),
customers AS (
    SELECT customer_id, count(*) AS orders, sum(m.cm) AS cm
    FROM orders LEFT JOIN (SELECT number, sum(cm) AS cm FROM lines GROUP BY number) m USING (number) GROUP BY customer_id
)
SELECT utm_campaign, count(*) AS customers, count_if(orders > 1) AS repeat_customers, CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(cm) AS DOUBLE) AS cm
FROM customers JOIN first_orders USING (customer_id) GROUP BY utm_campaign
