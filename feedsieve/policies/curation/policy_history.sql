WITH marked AS (
    SELECT policy_number, record_id, received_at,
        (plate_number, coverage_type, variant, deductible, price) AS terms,
        terms IS DISTINCT FROM lag(terms) OVER (
            PARTITION BY policy_number ORDER BY received_at, record_id) AS opens
    FROM (${checked_records})
    WHERE outcome = 'ok'
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY policy_number ORDER BY received_at, record_id)::BIGINT AS version_no
    FROM marked
)
SELECT policy_number, version_no, min(record_id) FILTER (opens) AS record_id,
    min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY policy_number ORDER BY version_no) AS valid_to,
    count(*) AS records
FROM numbered
GROUP BY policy_number, version_no
