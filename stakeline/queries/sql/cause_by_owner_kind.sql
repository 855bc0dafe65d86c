SELECT
    income_year,
    cause,
    IF(owner_is_person, 'person', 'corporate') AS owner_kind,
    count(*) AS companies,
    count(*) FILTER (has_employees) AS employers,
    sum(employees)::BIGINT AS employees,
    count(DISTINCT group_top) AS group_tops
FROM control_change_causes
WHERE curr_kind = 'foreign'
GROUP BY income_year, cause, owner_kind
