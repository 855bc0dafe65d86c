SELECT
    c.*,
    own.direct_status,
    own.tier,
    own.top_stake AS own_top_stake,
    head.top_name,
    head.top_country,
    head.top_stake,
    head.foreign_block,
    l.* EXCLUDE (income_year, company_id),
    e.has_employees,
    e.employer_units,
    e.employees
FROM basic_control_chain c
JOIN basic_control_status own ON own.income_year = c.income_year AND own.company_id = c.company_id
LEFT JOIN basic_control_status head
    ON head.income_year = c.income_year AND head.company_id = c.group_top
LEFT JOIN link_foreign_owner l ON l.income_year = c.income_year AND l.company_id = c.group_top
LEFT JOIN company_employment e ON e.company_id = c.company_id
