WITH codes(field_name, field_value, listed) AS (
    SELECT 'coverage_type', coverage_type, coverage_type IN ('MTPL', 'Limited Casco', 'Casco')
    FROM policy_records
    UNION ALL
    SELECT 'variant', variant, variant IN ('Compact', 'Basic', 'Comfort', 'Premium')
    FROM policy_records
    UNION ALL
    SELECT 'deductible', deductible::VARCHAR, deductible IN (100, 200, 500) FROM policy_records
)
SELECT field_name, field_value, coalesce(listed, false) AS allowed, count(*) AS records
FROM codes
GROUP BY ALL
