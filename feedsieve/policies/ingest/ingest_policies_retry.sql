SELECT error_keys, outcome, count(*) AS records, 2 AS attempts
FROM (${checked_json_lines})
GROUP BY error_keys, outcome
