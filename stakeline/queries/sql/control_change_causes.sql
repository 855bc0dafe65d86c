SELECT
    c.*,
    o.* EXCLUDE (income_year, company_id),
    mover_key,
    mover_stake,
    mover_country,
    has_employees,
    employees,
    CASE WHEN curr_kind = 'foreign' THEN
        CASE
            WHEN o.owner_key IS NULL THEN 'unresolved'
            WHEN mover_key IS NOT NULL THEN 'move'
            WHEN prior_stake IS NULL THEN 'sale'
            ELSE IF(prior_type = 'foreign', 'already_foreign_owner', 'stake_change')
        END
    END AS cause
FROM control_changes c
LEFT JOIN top_foreign_holder o ON o.income_year = c.income_year AND o.company_id = c.group_top
LEFT JOIN match_emigrants m ON m.income_year = c.income_year AND m.company_id = c.group_top
LEFT JOIN company_employment e ON e.company_id = c.company_id
