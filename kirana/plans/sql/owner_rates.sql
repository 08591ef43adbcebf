-- Shipped, cancelled and pending rates per listed owner for the run month and the two before.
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
lab AS (SELECT mp.*, o.spoc, month(order_date) AS m FROM mp JOIN owners o ON lower(mp.ops_spoc_email) = o.email),
s AS (
    SELECT spoc,
        sum(CASE WHEN m = month(DATE '{as_of}') THEN b_gmv END) AS b0,
        sum(CASE WHEN m = month(DATE '{as_of}') AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s0,
        sum(CASE WHEN m = month(DATE '{as_of}') AND (lower(line_status) = 'cancelled') THEN b_gmv END) AS c0,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 1 MONTH) THEN b_gmv END) AS b1,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 1 MONTH) AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s1,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 1 MONTH) AND (lower(line_status) = 'cancelled') THEN b_gmv END) AS c1,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 2 MONTH) THEN b_gmv END) AS b2,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 2 MONTH) AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s2,
        sum(CASE WHEN m = month(DATE '{as_of}' - INTERVAL 2 MONTH) AND (lower(line_status) = 'cancelled') THEN b_gmv END) AS c2
    FROM lab GROUP BY spoc
)
SELECT spoc,
    CAST(round(100 * (s0) / NULLIF(b0, 0), 0) AS BIGINT) AS dec_shipped_rate, CAST(round(100 * (c0) / NULLIF(b0, 0), 0) AS BIGINT) AS dec_cancelled_rate, CAST(round(100 * (b0 - s0 - c0) / NULLIF(b0, 0), 0) AS BIGINT) AS dec_pending_rate,
    CAST(round(100 * (s2) / NULLIF(b2, 0), 0) AS BIGINT) AS oct_shipped_rate, CAST(round(100 * (b2 - s2) / NULLIF(b2, 0), 0) AS BIGINT) AS oct_cancelled_rate, CAST(round(100 * (b2 - s2 - c2) / NULLIF(b2, 0), 0) AS BIGINT) AS oct_pending_rate,
    CAST(round(100 * (s1) / NULLIF(b1, 0), 0) AS BIGINT) AS nov_shipped_rate, CAST(round(100 * (b1 - s1) / NULLIF(b1, 0), 0) AS BIGINT) AS nov_cancelled_rate, CAST(round(100 * (b1 - s1 - c1) / NULLIF(b1, 0), 0) AS BIGINT) AS nov_pending_rate
FROM s
