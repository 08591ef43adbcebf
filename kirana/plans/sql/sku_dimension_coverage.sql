-- Share of eligible lines and revenue whose SKU has no package dimensions.
WITH eligible AS (
    SELECT * FROM margin_lines
    WHERE order_date BETWEEN DATE '{as_of}' - 32 AND DATE '{as_of}' - 1
      AND tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
),
d AS (SELECT sku, count(*) AS n FROM sku_dims GROUP BY sku)
SELECT e.c1_category, count(*) AS lines, count(*) FILTER (WHERE d.n IS NULL) AS missing_lines,
    count(*) FILTER (WHERE d.n > 1) AS repeated_lines,
    coalesce(sum(CASE WHEN d.n IS NULL THEN CAST(e.tax_excl_incl_ship_cod AS DOUBLE) END), 0.0) AS missing_revenue
FROM eligible e LEFT JOIN d ON e.sku = d.sku GROUP BY 1
