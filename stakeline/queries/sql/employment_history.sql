SELECT company_id, report_year, municipality, COALESCE(sum(employees), 0) / 2 AS employees
FROM employment_snapshots
WHERE has_employees AND company_id IN (SELECT company_id FROM passages)
GROUP BY company_id, report_year, municipality
