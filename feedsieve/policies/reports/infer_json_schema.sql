WITH found AS (
    SELECT json_key AS column_name,
        coalesce(list(DISTINCT json_type ORDER BY json_type) FILTER (json_type <> 'null'), [])
            AS kinds,
        bool_and(fits_bigint) FILTER (json_type <> 'null') AS all_fit,
        count(*) FILTER (json_type <> 'null') AS filled
    FROM (${json_members})
    GROUP BY json_key
    UNION ALL
    SELECT '_corrupt_record', ['string'], false, count(*) FROM (${json_objects}) WHERE doc IS NULL
    HAVING count(*) > 0
)
SELECT column_name, (row_number() OVER (ORDER BY column_name))::INTEGER AS ordinal,
    CASE WHEN all_fit THEN 'bigint'
         WHEN kinds IN (['decimal'], ['integer'], ['decimal', 'integer']) THEN 'double'
         WHEN kinds = ['boolean'] THEN 'boolean'
         WHEN kinds = ['array'] THEN 'array'
         WHEN kinds = ['object'] THEN 'struct'
         ELSE 'string' END AS column_type,
    filled
FROM found
