-- Per vendor code: four-month marketplace fulfilment next to the margin of the feature window.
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
s AS (
    SELECT allocated_vendor_code, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
        CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
        CAST(coalesce(sum(CASE WHEN (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END), 0) AS decimal(28,2)) AS shipped_gmv,
        CAST(coalesce(sum(CASE WHEN (lower(line_status) = 'cancelled') THEN b_gmv END), 0) AS decimal(28,2)) AS cancelled_gmv
    FROM mp WHERE allocated_vendor_code IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
),
eligible AS (
    SELECT * FROM margin_lines
    WHERE order_date BETWEEN DATE '{as_of}' - 32 AND DATE '{as_of}' - 1
      AND tax_excl_incl_ship_cod > 0 AND total_cp_actual <= tax_excl_incl_ship_cod
),
features AS (
    SELECT
        CAST(coalesce(b.length, 0) AS DOUBLE) AS length, CAST(coalesce(b.breadth, 0) AS DOUBLE) AS breadth,
        CAST(coalesce(b.height, 0) AS DOUBLE) AS height, CAST(coalesce(b.weight, 0) AS DOUBLE) AS weight,
        a.order_date, coalesce(a.booked_device, 'android') AS booked_device, a.order_quantity,
        CAST(a.order_tax AS DOUBLE) AS order_tax, CAST(a.coupoun_discount AS DOUBLE) AS coupoun_discount,
        CAST(a.total AS DOUBLE) AS total, a.sku,
        coalesce(a.sku_type, 'MarketPlace SKU') AS sku_type, coalesce(a.brand, 'lazer') AS brand,
        coalesce(a.leaf_category, 'Air Cooler') AS leaf_category, coalesce(a.category, 'Appliances') AS category,
        coalesce(a.c1_category, 'Furniture') AS c1_category, a.payment_mode, a.line_status AS state, a.city,
        CASE WHEN length(a.utm_source) >= 4 THEN a.utm_source ELSE 'unknown' END AS utm_source,
        CAST(a.shipping_charge AS DOUBLE) AS shipping_charge, CAST(a.cod_charge AS DOUBLE) AS cod_charge,
        CAST(a.bulk_discount AS DOUBLE) AS bulk_discount,
        CASE WHEN length(a.utm_campaign) >= 4 THEN a.utm_campaign ELSE 'unknown' END AS utm_campaign,
        CASE WHEN length(a.utm_medium) >= 4 THEN a.utm_medium ELSE 'unknown' END AS utm_medium,
        CAST(a.pincode AS BIGINT) AS pincode, CAST(a.order_no AS BIGINT) AS order_no,
        coalesce(a.allocated_vendor_code, 0) AS allocated_vendor_code,
        coalesce(a.warehouse_code, 'unknown') AS warehouse_code,
        coalesce(a.order_check_gstin = 'YES', false) AS order_check_gstin,
        CAST(a.b_gmv AS DOUBLE) AS b_gmv, CAST(a.tax_excl_incl_ship_cod AS DOUBLE) AS tax_excl_incl_ship_cod,
        CAST(a.total_cp_actual AS DOUBLE) AS total_cp_actual, a.user_aon,
        CAST(a.tax_excl_incl_ship_cod - a.total_cp_actual AS DOUBLE) / CAST(a.tax_excl_incl_ship_cod AS DOUBLE) AS gp_pct,
        CAST(a.tax_excl_incl_ship_cod - a.total_cp_actual AS DOUBLE) AS gp,
        CAST((CASE WHEN a.return_flag = 0 THEN a.tax_excl_incl_ship_cod - a.total_cp_actual ELSE 0 END)
             - a.freight_total AS DOUBLE) AS cm
    FROM eligible a LEFT JOIN sku_dims b ON a.sku = b.sku
    WHERE (a.pincode IS NULL OR regexp_matches(a.pincode, '^[+-]?[0-9]+$'))
      AND (a.order_no IS NULL OR regexp_matches(a.order_no, '^[+-]?[0-9]+$'))
),
f AS (
    SELECT allocated_vendor_code AS vendor_code,
        CAST(sum(booked_gmv) AS decimal(28,2)) AS booked_gmv, CAST(sum(shipped_gmv) AS decimal(28,2)) AS shipped_gmv
    FROM s
    WHERE month BETWEEN CAST(date_trunc('month', DATE '{as_of}') - INTERVAL 3 MONTH AS DATE)
                    AND CAST(date_trunc('month', DATE '{as_of}') AS DATE)
    GROUP BY 1
), m AS (
    SELECT allocated_vendor_code AS vendor_code, sum(gp) AS gp, sum(cm) AS cm FROM features GROUP BY 1
)
SELECT coalesce(f.vendor_code, m.vendor_code) AS vendor_code, f.booked_gmv, f.shipped_gmv,
    100.0 * CAST(f.shipped_gmv AS DOUBLE) / NULLIF(CAST(f.booked_gmv AS DOUBLE), 0) AS ff_rate, m.gp, m.cm
FROM f FULL OUTER JOIN m ON f.vendor_code = m.vendor_code
