-- Daily lines and booked GMV per fulfilment mode over the last thirty days.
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
d AS (
    SELECT order_date, mode, count(*) AS lines, CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv
    FROM enriched WHERE order_date BETWEEN DATE '{as_of}' - 30 AND DATE '{as_of}' - 1 GROUP BY 1, 2
)
SELECT *, CAST(booked_gmv AS DOUBLE) / NULLIF(CAST(sum(booked_gmv) OVER (PARTITION BY order_date) AS DOUBLE), 0) AS share_of_day
FROM d
