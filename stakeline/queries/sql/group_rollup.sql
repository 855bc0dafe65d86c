SELECT
    income_year,
    group_top,
    min(top_kind) AS top_kind,
    count(*) AS companies,
    max(depth) AS max_depth,
    count(*) FILTER (has_employees) AS employers,
    COALESCE(sum(employees), 0)::BIGINT AS employees,
    COALESCE(sum(aid), 0) AS aid
FROM refined_control_chain
LEFT JOIN company_employment USING (company_id)
LEFT JOIN aid_by_recipient USING (company_id)
GROUP BY income_year, group_top
