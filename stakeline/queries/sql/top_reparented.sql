SELECT
    (row_number() OVER (ORDER BY employees DESC NULLS LAST, establishment_id))::INTEGER AS row_no,
    establishment_id, old_parent, old_form, new_parent, new_form, has_employees, employees
FROM reparented_establishments
WHERE to_foreign_form
QUALIFY row_no <= 20
