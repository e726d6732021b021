WITH discards AS (
    SELECT policy_records.*, [
        coalesce(strftime(CASE
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_strptime(text, '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(text, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(text, '%d-%m-%Y %H:%M:%S')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
        END, '%Y-%m-%d %H:%M:%S'), text)
        FOR text IN [policy_start_date, policy_end_date]
    ] AS dates
    FROM policy_records
    WHERE record_id IN (SELECT record_id FROM (${checked_records}) WHERE outcome = 'ko')
), feed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(plate_number, ' *[A-Za-z]{2,3}[- ]?[0-9]{3} *')
             THEN upper(regexp_extract(plate_number, '[A-Za-z]+')) || '-'
                  || regexp_extract(plate_number, '[0-9]+')
             ELSE plate_number END AS plate_number,
        coalesce([code FOR code IN ['MTPL', 'Limited Casco', 'Casco']
                  IF lower(code) = lower(trim(coverage_type, ' '))][1], coverage_type)
                      AS coverage_type,
        coalesce([code FOR code IN ['Compact', 'Basic', 'Comfort', 'Premium']
                  IF lower(code) = lower(trim(variant, ' '))][1], variant) AS variant,
        dates[1] AS policy_start_date,
        dates[2] AS policy_end_date)
    FROM discards
)
SELECT record_id, plate_number, coverage_type, variant, policy_start_date, policy_end_date, outcome,
    error_keys
FROM (${standard_checks})
