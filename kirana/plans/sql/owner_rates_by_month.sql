-- Booked, shipped, cancelled GMV and true rates per listed owner and calendar month.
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
    SELECT o.spoc, CAST(date_trunc('month', order_date) AS DATE) AS month,
        CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
        CAST(coalesce(sum(CASE WHEN (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END), 0) AS decimal(28,2)) AS shipped_gmv,
        CAST(coalesce(sum(CASE WHEN (lower(line_status) = 'cancelled') THEN b_gmv END), 0) AS decimal(28,2)) AS cancelled_gmv
    FROM mp JOIN owners o ON lower(mp.ops_spoc_email) = o.email
    WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT spoc, month, booked_gmv, shipped_gmv, cancelled_gmv,
    100.0 * CAST(shipped_gmv AS DOUBLE) / NULLIF(CAST(booked_gmv AS DOUBLE), 0) AS shipped_rate,
    100.0 * CAST(cancelled_gmv AS DOUBLE) / NULLIF(CAST(booked_gmv AS DOUBLE), 0) AS cancelled_rate,
    100.0 * CAST(booked_gmv - shipped_gmv - cancelled_gmv AS DOUBLE) / NULLIF(CAST(booked_gmv AS DOUBLE), 0) AS pending_rate
FROM s
