-- Four-month marketplace fulfilment by vendor tenure in whole years since onboarding.
WITH onboarded AS (
    SELECT vendor_code, min(onboarded_on) AS onboarded_on FROM dealer_master GROUP BY vendor_code
), classified AS (
    SELECT l.*,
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
        END AS mode
    FROM ff_lines l
), mp AS (
    SELECT * FROM classified
    WHERE order_date BETWEEN CAST(date_trunc('month', DATE '{as_of}') - INTERVAL 3 MONTH AS DATE)
                         AND DATE '{as_of}' - 1
      AND lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
), s AS (
    SELECT date_sub('year', o.onboarded_on, DATE '{as_of}') AS tenure_years,
        count(DISTINCT mp.allocated_vendor_code) AS vendors, count(*) AS lines,
        CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
        CAST(coalesce(sum(CASE WHEN (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') THEN b_gmv END), 0) AS decimal(28,2)) AS shipped_gmv,
        CAST(coalesce(sum(CASE WHEN lower(line_status) = 'cancelled' THEN b_gmv END), 0) AS decimal(28,2)) AS cancelled_gmv
    FROM mp LEFT JOIN onboarded o ON mp.allocated_vendor_code = o.vendor_code
    GROUP BY 1
)
SELECT CAST(tenure_years AS INTEGER) AS tenure_years, vendors, lines, booked_gmv, shipped_gmv, cancelled_gmv,
    100.0 * CAST(shipped_gmv AS DOUBLE) / NULLIF(CAST(booked_gmv AS DOUBLE), 0) AS ff_rate,
    100.0 * CAST(cancelled_gmv AS DOUBLE) / NULLIF(CAST(booked_gmv AS DOUBLE), 0) AS cancelled_rate
FROM s
