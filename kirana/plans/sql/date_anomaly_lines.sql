-- Lines whose dates contradict each other or the run date.
WITH p AS (
    SELECT line_id, order_date, shipped_date, cancellation_date, report_date,
        list_sort(list_filter([
            CASE WHEN shipped_date < order_date THEN 'shipped_before_order' END,
            CASE WHEN cancellation_date < order_date THEN 'cancelled_before_order' END,
            CASE WHEN order_date > report_date THEN 'order_after_report' END,
            CASE WHEN order_date >= DATE '{as_of}' THEN 'order_not_before_run' END,
            CASE WHEN shipped_date IS NOT NULL AND cancellation_date IS NOT NULL THEN 'shipped_and_cancelled' END
        ], lambda x: x IS NOT NULL)) AS problems
    FROM ff_lines
)
SELECT * FROM p WHERE len(problems) > 0
