-- Repeated dimension keys and how many extra enriched rows each one creates.
WITH dc AS (SELECT vendor_code, count(*) AS copies FROM dealer_master GROUP BY vendor_code HAVING count(*) > 1),
lc AS (SELECT allocated_vendor_code, count(*) AS n FROM ff_lines GROUP BY allocated_vendor_code),
ds AS (SELECT sku, count(*) AS copies FROM liquidation_skus WHERE report_date = DATE '{as_of}' - 1
       GROUP BY sku HAVING count(*) > 1),
ls AS (SELECT sku, count(*) AS n FROM ff_lines GROUP BY sku),
u AS (
    SELECT 'dealer_master' AS dimension, CAST(dc.vendor_code AS VARCHAR) AS key, dc.copies, coalesce(lc.n, 0) AS affected_lines
    FROM dc LEFT JOIN lc ON dc.vendor_code = lc.allocated_vendor_code
    UNION ALL
    SELECT 'liquidation_skus', ds.sku, ds.copies, coalesce(ls.n, 0) FROM ds LEFT JOIN ls ON ds.sku = ls.sku
)
SELECT dimension, key, copies, affected_lines, affected_lines * (copies - 1) AS extra_rows FROM u
