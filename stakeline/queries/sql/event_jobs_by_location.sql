SELECT
    company_id,
    municipality,
    COALESCE(sum(employees), 0)::BIGINT AS employees,
    count(*) AS employer_units
FROM employment_snapshots
WHERE snapshot_date = DATE '2026-09-28'
    AND has_employees
    AND company_id IN (SELECT company_id FROM passages)
GROUP BY company_id, municipality
