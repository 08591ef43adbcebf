-- Per logged run: rows, conversions, duplicated conversions, logged times.
WITH k AS (
    SELECT run_id, google_click_id, conversion_name, conversion_time, count(*) AS n,
        min(logged_at) AS f, max(logged_at) AS l
    FROM conversion_log GROUP BY 1, 2, 3, 4
)
SELECT run_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS conversions, count(*) FILTER (WHERE n > 1) AS duplicated,
    min(f) AS first_logged, max(l) AS last_logged
FROM k GROUP BY run_id
