-- SKUs listed more than once in sku_dims and the feature rows their copies add.
WITH repeated AS (
    SELECT sku, count(*) AS copies,
        count(DISTINCT {'l': length, 'b': breadth, 'h': height, 'w': weight}) AS measure_sets,
        min(weight) AS min_weight, max(weight) AS max_weight
    FROM sku_dims GROUP BY sku HAVING count(*) > 1
), inputs AS (
    SELECT sku FROM margin_lines
    WHERE order_date BETWEEN DATE '{as_of}' - 32 AND DATE '{as_of}' - 1
      AND tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
      AND (pincode IS NULL OR regexp_matches(pincode, '^[+-]?[0-9]+$'))
      AND (order_no IS NULL OR regexp_matches(order_no, '^[+-]?[0-9]+$'))
), per_sku AS (
    SELECT sku, count(*) AS affected_lines FROM inputs GROUP BY sku
)
SELECT r.sku, r.copies, r.measure_sets, r.min_weight, r.max_weight,
    coalesce(p.affected_lines, 0) AS affected_lines,
    coalesce(p.affected_lines, 0) * (r.copies - 1) AS extra_feature_rows
FROM repeated r LEFT JOIN per_sku p ON r.sku = p.sku
