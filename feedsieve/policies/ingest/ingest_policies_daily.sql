WITH runs(run_date, outcome) AS (
    VALUES (DATE '2025-01-01', 'ok'), (DATE '2025-01-01', 'ko'),
           (DATE '2026-01-01', 'ok'), (DATE '2026-01-01', 'ko')
), lines AS (
    SELECT line_id, outcome, policy_number, failed,
        coalesce(landed_at AT TIME ZONE 'UTC', '-infinity') AS landed
    FROM (${checked_json_lines}) LEFT JOIN deliveries USING (file_id)
)
SELECT run_date, runs.outcome, count(line_id) AS records, count(DISTINCT policy_number) AS policies,
    coalesce(sum(len(failed)), 0)::BIGINT AS failures
FROM runs LEFT JOIN lines ON lines.outcome = runs.outcome AND landed < run_date + INTERVAL 6 HOUR
GROUP BY run_date, runs.outcome
