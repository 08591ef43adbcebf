-- Open marketplace lines and value per vendor city, with the oldest open order.
WITH cities AS (
    SELECT vendor_code, min(vendor_city) AS vendor_city FROM dealer_master GROUP BY vendor_code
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
    WHERE lower(mode) IN ('marketplace sku', 'marketplace sku -dealer')
      AND lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked') AND order_date < DATE '{as_of}'
)
SELECT c.vendor_city, count(DISTINCT mp.allocated_vendor_code) AS vendors, count(*) AS open_lines,
    CAST(coalesce(sum(mp.b_gmv), 0) AS decimal(28,2)) AS open_gmv, min(mp.order_date) AS oldest_order_date
FROM mp LEFT JOIN cities c ON mp.allocated_vendor_code = c.vendor_code
GROUP BY c.vendor_city
