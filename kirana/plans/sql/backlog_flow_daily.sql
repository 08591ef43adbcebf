-- Marketplace GMV received, shipped and cancelled per day over the thirty days before the run date.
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
ev AS (
    SELECT 'received' AS kind, order_date AS day, b_gmv FROM mp
    UNION ALL SELECT 'shipped', shipped_date, b_gmv FROM mp
    UNION ALL SELECT 'cancelled', cancellation_date, b_gmv FROM mp
), d AS (
    SELECT day,
        CAST(coalesce(sum(CASE WHEN kind = 'received' THEN b_gmv END), 0) AS decimal(28,2)) AS received_gmv,
        CAST(coalesce(sum(CASE WHEN kind = 'shipped' THEN b_gmv END), 0) AS decimal(28,2)) AS shipped_gmv,
        CAST(coalesce(sum(CASE WHEN kind = 'cancelled' THEN b_gmv END), 0) AS decimal(28,2)) AS cancelled_gmv,
        count(CASE WHEN kind = 'received' THEN 1 END) AS received_lines,
        count(CASE WHEN kind = 'shipped' THEN 1 END) AS shipped_lines,
        count(CASE WHEN kind = 'cancelled' THEN 1 END) AS cancelled_lines
    FROM ev
    WHERE day BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 1
    GROUP BY day
)
SELECT day, received_gmv, shipped_gmv, cancelled_gmv,
    CAST(received_gmv - shipped_gmv - cancelled_gmv AS decimal(28,2)) AS net_backlog_change,
    received_lines, shipped_lines, cancelled_lines
FROM d
