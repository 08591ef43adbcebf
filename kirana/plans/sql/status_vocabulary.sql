-- Every status spelling as stored, its volume and how each report classifies it.
SELECT line_status, count(*) AS lines, CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
    coalesce(lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed', 'allocated', 'picked'), false) AS pending_summary,
    coalesce(lower(line_status) IN ('awaiting procurement', 'packed', 'confirmed'), false) AS pending_ageing,
    coalesce((lower(line_status) LIKE '%ship%' OR lower(line_status) LIKE '%pick%' OR lower(line_status) LIKE '%deliver%' OR lower(line_status) LIKE 'dispatch%' OR lower(line_status) LIKE '%rto%' OR lower(line_status) LIKE '%return%'), false) AS shipped,
    coalesce(lower(line_status) = 'cancelled', false) AS cancelled
FROM ff_lines GROUP BY line_status
