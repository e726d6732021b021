WITH records AS (
    SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month, outcome,
        if(coverage_type IN ('MTPL', 'Limited Casco', 'Casco'), coverage_type, 'invalid')
            AS coverage,
        if(isfinite(price) AND price >= 1, price, 0) AS premium
    FROM (${checked_records})
)
SELECT received_month, coverage,
    count(*) FILTER (outcome = 'ok') AS accepted, count(*) FILTER (outcome = 'ko') AS rejected,
    sum(if(outcome = 'ok', premium, 0)) AS accepted_premium,
    sum(if(outcome = 'ko', premium, 0)) AS rejected_premium
FROM records
GROUP BY ROLLUP (received_month, coverage)
HAVING count(*) > 0
