-- Latest logged value per conversion.
WITH latest AS (
    SELECT google_click_id, conversion_name, conversion_time,
        arg_max_null(run_id, (adjustment_time, logged_at, run_id, adjusted_value)) AS run_id,
        max(adjustment_time) AS adjustment_time,
        arg_max_null(adjusted_value, (adjustment_time, logged_at, run_id, adjusted_value)) AS adjusted_value,
        count(*) AS uploads
    FROM conversion_log GROUP BY 1, 2, 3
)
SELECT * FROM latest
