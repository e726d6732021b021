WITH links(referring_column, target_column) AS (VALUES
    ('policy_records.file_id', 'deliveries.file_id'),
    ('policy_json_lines.file_id', 'deliveries.file_id'),
    ('policy_csv_lines.file_id', 'deliveries.file_id'),
    ('deliveries.replaces_file_id', 'deliveries.file_id'),
    ('deliveries.rule_set', 'field_rules.rule_set'),
    ('policy_corrections.record_id', 'policy_records.record_id')
), cells(name, value) AS (
    SELECT 'deliveries.file_id', file_id::VARCHAR FROM deliveries
    UNION ALL SELECT 'deliveries.replaces_file_id', replaces_file_id::VARCHAR FROM deliveries
    UNION ALL SELECT 'deliveries.rule_set', rule_set::VARCHAR FROM deliveries
    UNION ALL SELECT 'field_rules.rule_set', rule_set::VARCHAR FROM field_rules
    UNION ALL SELECT 'policy_corrections.record_id', record_id::VARCHAR FROM policy_corrections
    UNION ALL SELECT 'policy_csv_lines.file_id', file_id::VARCHAR FROM policy_csv_lines
    UNION ALL SELECT 'policy_json_lines.file_id', file_id::VARCHAR FROM policy_json_lines
    UNION ALL SELECT 'policy_records.file_id', file_id::VARCHAR FROM policy_records
    UNION ALL SELECT 'policy_records.record_id', record_id::VARCHAR FROM policy_records
)
SELECT referring_column, target_column, count(used.value) AS referring_rows,
    count(used.value) FILTER (known.value IS NULL) AS orphan_rows,
    count(DISTINCT used.value) FILTER (known.value IS NULL) AS missing_keys
FROM links
LEFT JOIN cells AS used ON used.name = referring_column
LEFT JOIN (SELECT DISTINCT * FROM cells) AS known
    ON known.name = target_column AND known.value = used.value
GROUP BY referring_column, target_column
