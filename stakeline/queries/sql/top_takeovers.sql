SELECT
    (row_number() OVER (ORDER BY employees DESC NULLS LAST, income_year, company_id))::INTEGER
        AS row_no,
    income_year, company_id, depth, group_top, owner_name, owner_country, linked_id,
    employer_units, employees
FROM basic_control_transitions
WHERE curr_ultimate = 'foreign' AND has_employees
QUALIFY row_no <= 20
