-- Line ids stored in more than one row, with the GMV the copies add.
WITH v AS (
    SELECT line_id, order_no, sku, order_date, shipped_date, cancellation_date, report_date, line_status,
        b_gmv, utm_source, allocation_mode, sku_type, payment_mode, allocated_vendor_code,
        allocated_vendor_name, count(*) AS n
    FROM ff_lines GROUP BY ALL
),
g AS (SELECT line_id, sum(n) AS copies, count(*) AS versions, min(b_gmv) AS gmv FROM v GROUP BY line_id)
SELECT line_id, CAST(copies AS BIGINT) AS copies, versions AS distinct_versions,
    CASE WHEN versions = 1 THEN CAST((copies - 1) * gmv AS decimal(28,2)) END AS extra_gmv
FROM g WHERE copies > 1
