-- Eligible margin lines whose pincode or order number is not an integer string.
WITH eligible AS (
    SELECT * FROM margin_lines
    WHERE order_date BETWEEN DATE '{as_of}' - 32 AND DATE '{as_of}' - 1
      AND tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
)
SELECT line_id, order_no, pincode,
    coalesce(pincode IS NOT NULL AND NOT regexp_matches(pincode, '^[+-]?[0-9]+$'), false) AS bad_pincode,
    coalesce(order_no IS NOT NULL AND NOT regexp_matches(order_no, '^[+-]?[0-9]+$'), false) AS bad_order_no
FROM eligible
WHERE (pincode IS NOT NULL AND NOT regexp_matches(pincode, '^[+-]?[0-9]+$'))
   OR (order_no IS NOT NULL AND NOT regexp_matches(order_no, '^[+-]?[0-9]+$'))
