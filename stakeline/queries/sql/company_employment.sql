SELECT
    company_id,
    count(*) FILTER (has_employees) AS employer_units,
    sum(employees)::BIGINT AS employees,
    max(has_employees) AS has_employees
FROM typed_dump
GROUP BY company_id
