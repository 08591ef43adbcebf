-- Per listed owner: vendors, open backlog, four-month booked and shipped GMV.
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
s AS (
    SELECT o.spoc, count(DISTINCT allocated_vendor_code) AS vendors,
        sum(CASE WHEN (lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked')) AND order_date < DATE '{as_of}' THEN b_gmv END) AS pending_gmv,
        sum(CASE WHEN order_date BETWEEN CAST(date_trunc('month', DATE '{as_of}') - INTERVAL 3 MONTH AS DATE) AND DATE '{as_of}' - 1 THEN b_gmv END) AS booked_gmv,
        sum(CASE WHEN order_date BETWEEN CAST(date_trunc('month', DATE '{as_of}') - INTERVAL 3 MONTH AS DATE) AND DATE '{as_of}' - 1 AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS shipped_gmv
    FROM mp JOIN owners o ON lower(mp.ops_spoc_email) = o.email GROUP BY o.spoc
)
SELECT p.spoc, coalesce(vendors, 0) AS vendors, CAST(coalesce(pending_gmv, 0) AS decimal(28,2)) AS pending_gmv,
    CAST(coalesce(booked_gmv, 0) AS decimal(28,2)) AS booked_gmv, CAST(coalesce(shipped_gmv, 0) AS decimal(28,2)) AS shipped_gmv
FROM spoc_owners p LEFT JOIN s ON p.spoc = s.spoc
