WITH RECURSIVE families(file_id, root_file_id, depth) AS (
    SELECT file_id, file_id, 0 FROM deliveries
    WHERE replaces_file_id IS NULL OR replaces_file_id NOT IN (SELECT file_id FROM deliveries)
    UNION ALL
    SELECT deliveries.file_id, root_file_id, depth + 1
    FROM families JOIN deliveries ON replaces_file_id = families.file_id
)
SELECT file_id, root_file_id, depth,
    root_file_id IS NOT NULL
    AND row_number() OVER (PARTITION BY root_file_id ORDER BY landed_at DESC, file_id DESC) = 1
        AS is_current
FROM deliveries LEFT JOIN families USING (file_id)
