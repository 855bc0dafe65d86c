SELECT
    count(*) AS moved,
    count(*) FILTER (has_employees) AS moved_employers,
    count(*) FILTER (to_foreign_form) AS to_foreign,
    count(*) FILTER (to_foreign_form AND has_employees) AS to_foreign_employers,
    (sum(employees) FILTER (to_foreign_form))::BIGINT AS to_foreign_employees
FROM reparented_establishments
