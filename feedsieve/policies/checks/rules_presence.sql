WITH fields AS (
    SELECT * EXCLUDE (file_id, received_at) FROM policy_records
), gaps AS (
    SELECT record_id,
        CASE WHEN COLUMNS(* EXCLUDE (record_id)) IS NULL
             THEN alias(COLUMNS(* EXCLUDE (record_id))) END AS 'null_\0',
        CASE WHEN coalesce(trim(COLUMNS(* EXCLUDE (record_id))::VARCHAR, ' '), '') = ''
             THEN alias(COLUMNS(* EXCLUDE (record_id))) END AS 'empty_\0'
    FROM fields
)
FROM (
    SELECT record_id, concat_ws(',', *COLUMNS('^null_')) AS null_fields,
        concat_ws(',', *COLUMNS('^empty_')) AS empty_fields
    FROM gaps
)
WHERE empty_fields <> ''
