-- The six snapshots behind the yearly headcounts.
SELECT
    establishment_id,
    snapshot_date,
    year(snapshot_date)::INTEGER AS report_year,
    company_id,
    municipality,
    has_employees ILIKE 'true' AS has_employees,
    headcount AS employees
FROM counted_establishments
WHERE snapshot_date IN ('2024-07-02', '2024-09-29', '2025-06-30', '2025-09-30')
UNION ALL
SELECT
    establishment_id,
    snapshot_date,
    year(snapshot_date)::INTEGER,
    company_id,
    site_address.municipality,
    has_employees,
    employees
FROM establishments_now
WHERE snapshot_date IN ('2026-06-30', '2026-09-28')
