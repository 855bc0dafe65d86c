-- The current business register without nesting.
SELECT
    company_id,
    company_name,
    e.legal_form.code AS legal_form,
    has_employees,
    employees,
    business_address.municipality AS municipality,
    business_address.municipality_name AS municipality_name
FROM entities_now e
