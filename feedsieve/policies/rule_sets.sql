-- Each stored rule set with its distinct keys, and whether all of them are standard checks.
SELECT rule_set, count(*) AS checks, count(check_key) = count(*) AS usable, list(check_key) AS keys
FROM (SELECT DISTINCT rule_set, field_name, rule_name FROM field_rules)
LEFT JOIN (${standard_keys}) USING (field_name, rule_name)
GROUP BY rule_set
