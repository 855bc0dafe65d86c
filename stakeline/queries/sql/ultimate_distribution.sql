SELECT
    income_year,
    ultimate,
    count(*) AS companies,
    count(*) FILTER (has_employees) AS employers,
    sum(employees)::BIGINT AS employees,
    count(NULLIF(depth, 0)) AS via_chain,
    max(depth) AS max_depth
FROM basic_control_result
GROUP BY income_year, ultimate
