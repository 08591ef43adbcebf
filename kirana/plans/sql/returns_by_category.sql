-- Returned lines, return rate and gross profit of returned lines per product category (feature input lines).
WITH inputs AS (
    SELECT * FROM margin_lines
    WHERE order_date BETWEEN DATE '{as_of}' - 32 AND DATE '{as_of}' - 1
      AND tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
      AND (pincode IS NULL OR regexp_matches(pincode, '^[+-]?[0-9]+$'))
      AND (order_no IS NULL OR regexp_matches(order_no, '^[+-]?[0-9]+$'))
), c AS (
    SELECT coalesce(c1_category, 'Furniture') AS c1_category, coalesce(category, 'Appliances') AS category,
        count(*) AS lines,
        count(*) FILTER (WHERE return_flag = 1) AS returned_lines,
        sum(CAST(tax_excl_incl_ship_cod AS DOUBLE)) FILTER (WHERE return_flag = 1) AS returned_revenue,
        sum(CAST(tax_excl_incl_ship_cod - total_cp_actual AS DOUBLE)) FILTER (WHERE return_flag = 1) AS gp_lost_to_returns
    FROM inputs GROUP BY 1, 2
)
SELECT *, CAST(returned_lines AS DOUBLE) / lines AS return_rate FROM c
