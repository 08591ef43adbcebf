-- Rows, distinct lines, booked GMV and staleness per report date.
SELECT report_date, count(*) AS rows, count(DISTINCT line_id) AS distinct_lines,
    CAST(coalesce(sum(b_gmv), 0) AS decimal(28,2)) AS booked_gmv,
    CAST((DATE '{as_of}' - 1) - report_date AS INTEGER) AS days_behind
FROM ff_lines GROUP BY report_date
