-- Without ingestion_dt, which is the time of the run.
WITH staged AS (
    SELECT record_id, failed,
        [key FOR key IN failed IF regexp_matches(key, '^(policy|plate)_number')] AS identity,
        [key FOR key IN failed IF regexp_matches(key, '^(driver|vehicle)_')] AS risk
    FROM (${checked_records})
)
SELECT record_id,
    CASE WHEN identity <> [] THEN 'identity_ko' WHEN risk <> [] THEN 'risk_ko'
         WHEN failed <> [] THEN 'terms_ko' ELSE 'terms_ok' END AS route,
    coalesce(array_to_string(
        CASE route WHEN 'identity_ko' THEN identity WHEN 'risk_ko' THEN risk ELSE failed END, ','
    ), '') AS error_keys
FROM staged
