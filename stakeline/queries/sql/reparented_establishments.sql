WITH moves AS (
    SELECT
        d.establishment_id,
        d.company_id AS old_parent,
        s.company_id AS new_parent,
        (SELECT legal_form FROM merge_legal_forms f WHERE f.company_id = d.company_id) AS old_form,
        (SELECT legal_form FROM merge_legal_forms f WHERE f.company_id = s.company_id) AS new_form,
        d.has_employees,
        d.employees
    FROM typed_dump d
    JOIN establishment_snapshots s ON s.establishment_id = d.establishment_id
    WHERE s.snapshot_date = DATE '2025-12-31' AND s.company_id <> d.company_id
)
SELECT
    *,
    (new_form IN ('NUF', 'UTLA')) IS TRUE AND (old_form IN ('NUF', 'UTLA')) IS NOT TRUE
        AS to_foreign_form
FROM moves
