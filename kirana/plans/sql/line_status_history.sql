-- Runs of equal statuses per order line over the kept snapshot days.
WITH daily AS (
    SELECT line_id, report_date, max(lower(trim(line_status, ' '))) AS status FROM ff_history GROUP BY ALL
),
marked AS (
    SELECT *, row_number() OVER line AS n, lag(status) OVER line IS DISTINCT FROM status OR row_number() OVER line = 1 AS begins
    FROM daily WINDOW line AS (PARTITION BY line_id ORDER BY report_date)
),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY line_id ORDER BY report_date) AS run FROM marked),
runs AS (SELECT line_id, run, any_value(status) AS status, min(report_date) AS valid_from, count(*) AS days_seen FROM numbered GROUP BY line_id, run)
SELECT line_id, status, valid_from, lead(valid_from) OVER (PARTITION BY line_id ORDER BY run) AS valid_to, days_seen FROM runs
