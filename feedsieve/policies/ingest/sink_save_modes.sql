WITH loads AS (
    SELECT count(*) FILTER (received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') AS first_load,
        count(*) - first_load AS second_load
    FROM (${checked_records})
    WHERE outcome = 'ok'
)
SELECT 'overwrite' AS save_mode, 0 AS first_records, second_load AS second_records, false AS failed
FROM loads
UNION ALL SELECT 'unset', 0, second_load, false FROM loads
UNION ALL SELECT 'append', first_load, second_load, false FROM loads
UNION ALL SELECT 'ignore', first_load, 0, false FROM loads
UNION ALL SELECT 'errorifexists', first_load, 0, true FROM loads
