WITH comparisons (income_year, start_date, end_date) AS (
    VALUES
        (2024, DATE '2024-07-02', DATE '2026-06-30'),
        (2024, DATE '2024-09-29', DATE '2026-09-28'),
        (2025, DATE '2025-06-30', DATE '2026-06-30'),
        (2025, DATE '2025-09-30', DATE '2026-09-28')
),
sightings AS (
    SELECT *, COALESCE(IF(has_employees, employees, 0), 0) AS jobs
    FROM employment_snapshots
    JOIN comparisons ON snapshot_date IN (start_date, end_date)
),
workplaces AS (
    SELECT
        income_year,
        unnest(list_distinct([a.company_id, b.company_id])) AS party,
        a.company_id AS old_parent,
        b.company_id AS new_parent,
        a.jobs AS old_jobs,
        b.jobs AS new_jobs
    FROM (SELECT * FROM sightings WHERE snapshot_date = start_date) a
    FULL JOIN (SELECT * FROM sightings WHERE snapshot_date = end_date) b
        USING (establishment_id, income_year, start_date)
),
roles AS (
    SELECT *, (old_parent = party) IS TRUE AS had, (new_parent = party) IS TRUE AS has
    FROM workplaces
)
SELECT
    e.income_year,
    company_id,
    jobs_before,
    COALESCE(sum(greatest(new_jobs - old_jobs, 0)) FILTER (had AND has), 0) / 2 AS grown,
    COALESCE(sum(greatest(old_jobs - new_jobs, 0)) FILTER (had AND has), 0) / 2 AS shrunk,
    COALESCE(sum(new_jobs) FILTER (old_jobs IS NULL), 0) / 2 AS opened,
    COALESCE(sum(old_jobs) FILTER (new_jobs IS NULL), 0) / 2 AS closed,
    COALESCE(sum(new_jobs) FILTER (NOT had AND old_jobs IS NOT NULL), 0) / 2 AS moved_in,
    COALESCE(sum(old_jobs) FILTER (NOT has AND new_jobs IS NOT NULL), 0) / 2 AS moved_out,
    jobs_2026
FROM event_employment e
LEFT JOIN roles r ON r.income_year = e.income_year AND party = company_id
GROUP BY e.income_year, company_id, jobs_before, jobs_2026
