-- The establishments on the dump date.
SELECT
    establishment_id,
    company_id,
    has_employees = 'true' AS has_employees,
    TRY_CAST(headcount AS INTEGER) AS employees
FROM counted_establishments
WHERE snapshot_date = DATE '2024-07-01'
