-- Open lines of SKUs on yesterday's liquidation list and the markdown they would cost, per vendor.
WITH listed AS (
    SELECT sku, max(discount_pct) AS discount_pct FROM liquidation_skus
    WHERE report_date = DATE '{as_of}' - 1 GROUP BY sku
), o AS (
    SELECT l.allocated_vendor_code, l.sku, l.b_gmv, q.discount_pct
    FROM ff_lines l JOIN listed q ON l.sku = q.sku
    WHERE lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked') AND l.order_date < DATE '{as_of}'
)
SELECT allocated_vendor_code, count(*) AS open_lines,
    CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS open_gmv,
    count(CASE WHEN discount_pct IS NULL THEN 1 END) AS lines_without_discount,
    coalesce(sum(CAST(b_gmv AS DOUBLE) * discount_pct / 100.0), 0.0) AS markdown_exposure,
    count(DISTINCT sku) AS distinct_skus
FROM o
GROUP BY allocated_vendor_code
