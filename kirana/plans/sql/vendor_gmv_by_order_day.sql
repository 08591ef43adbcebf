-- Lines and booked GMV per vendor code and order day over the whole snapshot.
SELECT allocated_vendor_code, order_date, count(*) AS lines,
    CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv
FROM ff_lines
GROUP BY 1, 2
