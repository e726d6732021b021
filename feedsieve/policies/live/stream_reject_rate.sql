WITH windowed AS (
    SELECT outcome,
        to_timestamp((floor(epoch(received_at) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM (${checked_records})
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS records,
    count(*) FILTER (outcome = 'ko') AS rejected, rejected / records AS reject_rate
FROM windowed
GROUP BY window_start
