WITH heard AS (
    SELECT DISTINCT sender, make_timestamp(epoch_us(landed_at))::DATE AS resumed_on
    FROM deliveries
    WHERE sender IS NOT NULL
), waits AS (
    SELECT sender, lag(resumed_on) OVER (PARTITION BY sender ORDER BY resumed_on) AS last_heard_on,
        resumed_on, (resumed_on - last_heard_on)::INTEGER AS days
    FROM heard
)
SELECT *, median(days) OVER (PARTITION BY sender) AS usual_days
FROM waits
QUALIFY days > usual_days * 3
