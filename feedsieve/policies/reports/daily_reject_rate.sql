WITH days AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_day, count(*) AS records,
        count(*) FILTER (outcome = 'ko') AS rejected
    FROM (${checked_records})
    GROUP BY received_day
)
SELECT *, rejected / records AS reject_rate,
    sum(rejected) OVER earlier / sum(records) OVER earlier AS baseline_rate,
    coalesce(rejected * sum(records) OVER earlier > 2 * records * sum(rejected) OVER earlier, false)
        AS alert
FROM days
WINDOW earlier
    AS (ORDER BY received_day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
