-- Conversions, clicks and uploaded value per logged run and campaign, each conversion once per run.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, google_click_id, conversion_name, conversion_time
        ORDER BY adjustment_time DESC NULLS LAST, logged_at DESC NULLS LAST, adjusted_value DESC NULLS LAST) AS rn
    FROM conversion_log
)
SELECT run_id, conversion_name, count(*) AS conversions, count(DISTINCT google_click_id) AS clicks,
    sum(adjusted_value) AS total_value
FROM ranked WHERE rn = 1
GROUP BY run_id, conversion_name
