WITH records AS (
    SELECT sender, strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS landed_month, file_id,
        outcome, failed,
        epoch_us(landed_at) - epoch_us(received_at) > 168 * 3600 * 1000000::BIGINT AS is_late
    FROM (${checked_records}) LEFT JOIN deliveries USING (file_id)
), totals AS (
    SELECT sender, landed_month, count(DISTINCT file_id) AS files, count(*) AS records,
        count(*) FILTER (outcome = 'ko') AS rejected, count(*) FILTER (is_late) AS late
    FROM records
    GROUP BY ALL
), worst AS (
    SELECT sender, landed_month, top_check
    FROM (SELECT sender, landed_month, unnest(failed) AS top_check FROM records)
    GROUP BY sender, landed_month, top_check
    QUALIFY row_number()
        OVER (PARTITION BY sender, landed_month ORDER BY count(*) DESC, top_check) = 1
)
SELECT totals.*, top_check
FROM totals LEFT JOIN worst
    ON totals.sender IS NOT DISTINCT FROM worst.sender
   AND totals.landed_month IS NOT DISTINCT FROM worst.landed_month
