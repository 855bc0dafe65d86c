WITH year_before (income_year, company_id, prev_ultimate, prev_group_top) AS (
    SELECT income_year + 1, company_id, ultimate, group_top
    FROM basic_control_result
)
SELECT
    income_year, company_id, prev_ultimate, ultimate AS curr_ultimate, prev_group_top, group_top,
    depth, owner_name, owner_country, linked_id, has_employees, employer_units, employees
FROM basic_control_result
JOIN year_before USING (income_year, company_id)
WHERE income_year IN (2024, 2025) AND ultimate <> prev_ultimate
