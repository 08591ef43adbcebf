-- Per vendor with marketplace orders in the last 120 days: last order, recent (30 days) and earlier (90 days) lines and value.
WITH classified AS (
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
    WHERE allocated_vendor_code IS NOT NULL
      AND order_date BETWEEN DATE '{as_of}' - 120 AND DATE '{as_of}' - 1
      AND lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
), v AS (
    SELECT allocated_vendor_code, max(order_date) AS last_order_date,
        count(*) FILTER (WHERE order_date >= DATE '{as_of}' - 30) AS recent_lines,
        count(*) FILTER (WHERE order_date < DATE '{as_of}' - 30) AS earlier_lines,
        CAST(coalesce(sum(b_gmv) FILTER (WHERE order_date >= DATE '{as_of}' - 30), 0) AS decimal(28,2)) AS recent_booked_gmv,
        CAST(coalesce(sum(b_gmv) FILTER (WHERE order_date < DATE '{as_of}' - 30), 0) AS decimal(28,2)) AS earlier_booked_gmv
    FROM mp GROUP BY allocated_vendor_code
)
SELECT allocated_vendor_code, last_order_date, CAST(DATE '{as_of}' - last_order_date AS INTEGER) AS days_since_last_order,
    recent_lines, earlier_lines, recent_booked_gmv, earlier_booked_gmv, recent_lines = 0 AS dormant
FROM v
