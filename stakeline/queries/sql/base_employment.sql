SELECT municipality, report_year, COALESCE(sum(employees), 0) / 2 AS employees
FROM employment_snapshots
WHERE has_employees AND municipality IS NOT NULL
GROUP BY municipality, report_year
