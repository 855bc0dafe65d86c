SELECT
    (row_number() OVER (ORDER BY employees DESC NULLS LAST, income_year, company_id))::INTEGER
        AS row_no,
    income_year, company_id, group_top, owner_name, mover_country, owner_country,
    floor(1000 * mover_stake + 0.5) / 1000 AS mover_stake,
    floor(1000 * owner_stake + 0.5) / 1000 AS owner_stake,
    employees
FROM control_change_causes
WHERE cause = 'move' AND has_employees
QUALIFY row_no <= 12
