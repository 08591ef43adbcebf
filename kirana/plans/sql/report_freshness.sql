-- Newest report date in the snapshot.
SELECT max(report_date) AS report_date FROM ff_lines
