WITH folders(source_name, outcome) AS (
    VALUES ('json', 'ok'), ('json', 'ko'), ('csv', 'ok'), ('csv', 'ko'), ('parquet', 'ok'),
        ('parquet', 'ko')
), routed AS (
    SELECT 'json' AS source_name, outcome, failed FROM (${checked_json_lines})
    UNION ALL SELECT 'csv', outcome, failed FROM (${checked_csv_lines})
    UNION ALL SELECT 'parquet', outcome, failed FROM (${checked_records})
)
SELECT source_name, outcome, count(failed) AS records,
    coalesce(sum(len(failed)), 0)::BIGINT AS failures
FROM folders LEFT JOIN routed USING (source_name, outcome)
GROUP BY source_name, outcome
