WITH allowed(field_name, choices) AS (
    VALUES ('coverage_type', ['MTPL', 'Limited Casco', 'Casco']),
           ('variant', ['Compact', 'Basic', 'Comfort', 'Premium']),
           ('deductible', ['100', '200', '500'])
), codes AS (
    UNPIVOT (
        SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month,
            coverage_type, variant, deductible::VARCHAR AS deductible
        FROM (${checked_records})
        WHERE outcome = 'ok'
    ) ON coverage_type, variant, deductible INTO NAME field_name VALUE code
), cells AS (
    SELECT received_month, field_name, choice, k, count(*) AS records,
        count(*) FILTER (code = choice) AS hits
    FROM codes JOIN (SELECT field_name, unnest(choices) AS choice, len(choices) AS k FROM allowed)
        USING (field_name)
    GROUP BY ALL
), shares AS (
    SELECT *, (hits + 1) / (records + k) AS p,
        (sum(if(received_month < '2025-01', hits, 0)) OVER same_choice + 1)
        / (sum(if(received_month < '2025-01', records, 0)) OVER same_choice + k) AS q
    FROM cells
    WINDOW same_choice AS (PARTITION BY field_name, choice)
)
SELECT received_month, field_name, records, sum((p - q) * ln(p / q)) AS stability_index
FROM shares
WHERE received_month >= '2025-01'
GROUP BY ALL
