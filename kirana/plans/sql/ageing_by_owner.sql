-- Backlog ageing per listed owner (NULL owner for lines without a listed owner).
WITH enriched AS (
    SELECT l.*, d.ops_spoc_email,
        CASE WHEN q.sku IS NULL THEN 'False' ELSE 'True' END AS liquidation_flag,
        CASE
            WHEN lower(l.utm_source) = 'dealer' AND lower(l.allocation_mode) = 'mp' THEN 'MarketPlace SKU -Dealer'
            WHEN lower(l.utm_source) = 'dealer' AND lower(l.sku_type) = 'marketplace sku'
                 AND lower(l.allocation_mode) = 'jit' THEN 'JIT/OEM -Dealer'
            WHEN lower(l.utm_source) = 'dealer' THEN l.sku_type || ' -Dealer'
            WHEN lower(l.allocation_mode) = 'none' OR l.allocation_mode IS NULL THEN l.sku_type
            WHEN lower(l.sku_type) = 'marketplace sku' AND lower(l.allocation_mode) = 'jit' THEN 'JIT/OEM'
            WHEN lower(l.sku_type) IN ('planned inventory sku', 'private label sku')
                 AND lower(l.allocation_mode) = 'mp' THEN 'MarketPlace SKU'
            ELSE l.sku_type
        END AS mode,
        CASE WHEN lower(l.payment_mode) = 'cod' THEN 'cod' ELSE 'prepaid' END AS payment_type,
        d.vendor_code IS NOT NULL AS vendor_matched
    FROM ff_lines l
    LEFT JOIN dealer_master d ON l.allocated_vendor_code = d.vendor_code
    LEFT JOIN (SELECT sku FROM liquidation_skus WHERE report_date = DATE '{as_of}' - 1) q ON l.sku = q.sku
),
mp AS (
    SELECT * FROM enriched WHERE lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
), owners AS (SELECT lower(ops_spoc_email) AS email, spoc FROM spoc_owners),
pend AS (
    SELECT o.spoc, DATE '{as_of}' - order_date AS age, b_gmv
    FROM mp LEFT JOIN owners o ON lower(mp.ops_spoc_email) = o.email WHERE (lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed'))
)
SELECT spoc, CAST(sum(CASE WHEN age BETWEEN 1 AND 3 THEN b_gmv END) AS decimal(28,2)) AS "1_2_days",
    CAST(sum(CASE WHEN age BETWEEN 4 AND 6 THEN b_gmv END) AS decimal(28,2)) AS "3_5_days",
    CAST(sum(CASE WHEN age BETWEEN 7 AND 9 THEN b_gmv END) AS decimal(28,2)) AS "6_8_days",
    CAST(sum(CASE WHEN age BETWEEN 10 AND 11 THEN b_gmv END) AS decimal(28,2)) AS "9_10_days",
    CAST(sum(CASE WHEN age >= 12 THEN b_gmv END) AS decimal(28,2)) AS "above_10_days",
    CAST(sum(b_gmv) AS decimal(28,2)) AS total_pending
FROM pend GROUP BY spoc
