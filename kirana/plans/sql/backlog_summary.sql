-- Yesterday's backlog movement of marketplace lines (one row).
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
),
sums AS (
    SELECT
        sum(CASE WHEN order_date = DATE '{as_of}' - 1 THEN b_gmv END) AS r,
        sum(CASE WHEN shipped_date = DATE '{as_of}' - 1 THEN b_gmv END) AS s,
        sum(CASE WHEN cancellation_date = DATE '{as_of}' - 1 THEN b_gmv END) AS c,
        sum(CASE WHEN order_date < DATE '{as_of}' AND (lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked')) THEN b_gmv END) AS p
    FROM mp
)
SELECT CAST(p - r + s + c AS decimal(28,2)) AS total_pendency_till_yesterday, CAST(r AS decimal(28,2)) AS order_received_today,
    CAST(s AS decimal(28,2)) AS shipped_today, CAST(c AS decimal(28,2)) AS cancelled_today, CAST(p AS decimal(28,2)) AS total_pending
FROM sums
