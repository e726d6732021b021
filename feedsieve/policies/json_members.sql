-- One row per top-level key of each line that is a JSON object.
SELECT line_id, file_id, member.key AS json_key,
    CASE member.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE if(regexp_full_match(member.value::VARCHAR, '-?[0-9]+'), 'integer', 'decimal')
    END AS json_type,
    json_type = 'integer' AND TRY_CAST(member.value::VARCHAR AS BIGINT) IS NOT NULL AS fits_bigint
FROM (${json_objects}), json_each(doc) AS member
