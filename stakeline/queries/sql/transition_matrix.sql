SELECT
    income_year,
    prev_ultimate,
    curr_ultimate,
    count(*) AS companies,
    count(*) FILTER (has_employees) AS employers,
    sum(employees)::BIGINT AS employees,
    count(NULLIF(depth, 0)) AS via_chain
FROM basic_control_transitions
WHERE prev_ultimate = 'foreign' OR curr_ultimate = 'foreign'
GROUP BY income_year, prev_ultimate, curr_ultimate
