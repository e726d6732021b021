WITH lags AS (
    SELECT sender, count(*) AS records,
        list_sort(list(floor((epoch_us(landed_at) - epoch_us(received_at)) / 3600e6)::BIGINT))
            AS hours
    FROM policy_records JOIN deliveries USING (file_id)
    GROUP BY sender
)
SELECT sender, records,
    hours[(records * 50 + 99) // 100] AS p50_hours,
    hours[(records * 95 + 99) // 100] AS p95_hours,
    hours[(records * 99 + 99) // 100] AS p99_hours,
    hours[records] AS max_hours
FROM lags
