-- Orders with at least one shipped line and at least one line still open, each line counted once.
WITH ranked AS (
    SELECT order_no, line_id, line_status, b_gmv, allocated_vendor_code, order_date,
        row_number() OVER (PARTITION BY order_no, line_id
            ORDER BY report_date DESC NULLS LAST, line_status DESC NULLS LAST, b_gmv DESC NULLS LAST,
                     allocated_vendor_code DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
    FROM ff_lines WHERE order_no IS NOT NULL AND line_id IS NOT NULL
), l AS (
    SELECT *, (lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%') AS shipped,
        coalesce(lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked'), false) AND order_date < DATE '{as_of}' AS is_open,
        lower(line_status) = 'cancelled' AS cancelled
    FROM ranked WHERE rn = 1
), o AS (
    SELECT order_no, count(*) AS lines,
        count(*) FILTER (WHERE shipped) AS shipped_lines,
        count(*) FILTER (WHERE is_open) AS open_lines,
        count(*) FILTER (WHERE cancelled) AS cancelled_lines,
        CAST(coalesce(sum(b_gmv) FILTER (WHERE shipped), 0) AS decimal(28,2)) AS shipped_gmv,
        CAST(coalesce(sum(b_gmv) FILTER (WHERE is_open), 0) AS decimal(28,2)) AS open_gmv,
        count(DISTINCT allocated_vendor_code) AS vendors,
        min(order_date) AS first_order_date
    FROM l GROUP BY order_no
)
SELECT * FROM o WHERE shipped_lines > 0 AND open_lines > 0
