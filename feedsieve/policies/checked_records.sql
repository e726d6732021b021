-- The typed feed with the results of the standard checks.
WITH feed AS (FROM policy_records)
FROM (${standard_checks})
