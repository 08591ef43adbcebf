-- League table of the 50 vendors with most marketplace booked GMV over four months.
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
f AS (
    SELECT *, date_trunc('month', order_date) AS ms FROM mp
    WHERE allocated_vendor_name IS NOT NULL
      AND order_date BETWEEN CAST(date_trunc('month', DATE '{as_of}') - INTERVAL 3 MONTH AS DATE)
                         AND last_day(DATE '{as_of}')
),
g AS (
    SELECT min(allocated_vendor_name) AS vendor_name,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') THEN b_gmv END) AS b0,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s0,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') - INTERVAL 1 MONTH THEN b_gmv END) AS b1,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') - INTERVAL 1 MONTH AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s1,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') - INTERVAL 2 MONTH THEN b_gmv END) AS b2,
        sum(CASE WHEN ms = date_trunc('month', DATE '{as_of}') - INTERVAL 2 MONTH AND (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS s2,
        sum(b_gmv) AS t, sum(CASE WHEN (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END) AS ts
    FROM f GROUP BY lower(allocated_vendor_name)
),
top AS (SELECT * FROM g ORDER BY t DESC NULLS LAST, vendor_name ASC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY coalesce(CAST(round(t, 0) AS BIGINT), 0) DESC, vendor_name ASC) AS INTEGER) AS top_seller, vendor_name,
    coalesce(CAST(round(b0, 0) AS BIGINT), 0) AS dec_booked_gmv, coalesce(CAST(round(s0, 0) AS BIGINT), 0) AS dec_shipped_gmv, coalesce(CAST(round(100 * (s0) / NULLIF(b0, 0), 0) AS BIGINT), 0) AS ff_rate_dec,
    coalesce(CAST(round(b1, 0) AS BIGINT), 0) AS nov_booked_gmv, coalesce(CAST(round(s1, 0) AS BIGINT), 0) AS nov_shipped_gmv, coalesce(CAST(round(100 * (s1) / NULLIF(b1, 0), 0) AS BIGINT), 0) AS ff_rate_nov,
    coalesce(CAST(round(b2, 0) AS BIGINT), 0) AS oct_booked_gmv, coalesce(CAST(round(s2, 0) AS BIGINT), 0) AS oct_shipped_gmv, coalesce(CAST(round(100 * (s2) / NULLIF(b2, 0), 0) AS BIGINT), 0) AS ff_rate_oct,
    coalesce(CAST(round(t, 0) AS BIGINT), 0) AS total_gmv, coalesce(CAST(round(ts, 0) AS BIGINT), 0) AS total_shipped_gmv
FROM top
