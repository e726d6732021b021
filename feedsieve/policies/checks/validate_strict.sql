SELECT line_id, outcome AS default_outcome,
    if(outcome = 'ok' AND undecided = [], 'ok', 'ko') AS strict_outcome,
    coalesce(array_to_string(undecided, ','), '') AS undecided_keys
FROM (${checked_csv_lines})
