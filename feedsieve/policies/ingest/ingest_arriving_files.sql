WITH runs(run_date, run_time) AS (VALUES
    (DATE '2025-01-01', TIMESTAMPTZ '2025-01-01 06:00:00+00'),
    (DATE '2026-01-01', TIMESTAMPTZ '2026-01-01 06:00:00+00')
), first_runs AS (
    SELECT line_id, min(run_date) AS run_date
    FROM policy_json_lines
    LEFT JOIN deliveries USING (file_id)
    JOIN runs ON landed_at IS NULL OR landed_at < run_time
    GROUP BY line_id
), feed AS (${typed_json_lines})
SELECT run_date,
    count(*) FILTER (outcome = 'ok') AS accepted, count(*) FILTER (outcome = 'ko') AS rejected
FROM runs LEFT JOIN first_runs USING (run_date) LEFT JOIN (${standard_checks}) USING (line_id)
GROUP BY run_date
