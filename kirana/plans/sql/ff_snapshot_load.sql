-- The stored snapshot after a load: each distinct row once.
SELECT DISTINCT line_id, order_no, sku, order_date, shipped_date, cancellation_date, report_date, line_status,
    b_gmv, utm_source, allocation_mode, sku_type, payment_mode, allocated_vendor_code, allocated_vendor_name
FROM ff_lines
