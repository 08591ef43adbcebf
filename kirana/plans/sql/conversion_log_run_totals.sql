-- Per logged run: conversions, campaigns and uploaded value, each conversion once (its latest copy).
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, google_click_id, conversion_name, conversion_time
        ORDER BY adjustment_time DESC NULLS LAST, logged_at DESC NULLS LAST, adjusted_value DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY run_id, google_click_id, conversion_name, conversion_time) AS n
    FROM conversion_log
)
SELECT run_id, count(*) AS conversions, count(DISTINCT conversion_name) AS campaigns,
    sum(adjusted_value) AS total_value, avg(adjusted_value) AS avg_value, max(adjusted_value) AS max_value,
    CAST(sum(n) - count(*) AS BIGINT) AS rerun_copies
FROM ranked WHERE rn = 1
GROUP BY run_id
