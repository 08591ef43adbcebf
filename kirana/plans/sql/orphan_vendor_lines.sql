-- Vendor codes on snapshot lines that the vendor master does not know.
SELECT allocated_vendor_code, count(*) AS lines, CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ff_lines
WHERE allocated_vendor_code IS NOT NULL
  AND allocated_vendor_code NOT IN (SELECT vendor_code FROM dealer_master WHERE vendor_code IS NOT NULL)
GROUP BY allocated_vendor_code
