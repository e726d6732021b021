WITH records AS (${checked_records}), counted AS (
    SELECT *, (SELECT count(*) FROM records WHERE list_has_any(failed, keys)) AS refused
    FROM (${rule_sets})
)
SELECT rule_set, checks, usable,
    CASE WHEN usable THEN (SELECT count(*) FROM records) - refused END AS accepted,
    CASE WHEN usable THEN refused END AS rejected,
    CASE WHEN usable THEN (SELECT count(*) FROM records WHERE outcome = 'ko') - refused END
        AS newly_accepted
FROM counted
