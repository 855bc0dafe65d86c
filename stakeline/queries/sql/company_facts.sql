-- The best known name and head office of every company, with its current staff.
SELECT
    company_id,
    COALESCE(n.company_name, s.company_name) AS written,
    COALESCE(n.municipality, s.municipality) AS municipality,
    n.has_employees,
    n.employees
FROM flat_entities n
FULL JOIN entity_snapshot s USING (company_id)
