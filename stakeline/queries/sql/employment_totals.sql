SELECT
    y.report_year,
    (
        SELECT round_even(COALESCE(sum(employees), 0), 0)::BIGINT
        FROM employment_history h
        WHERE h.report_year = y.report_year
    ) AS cohort_jobs,
    (
        SELECT round_even(COALESCE(sum(employees), 0), 0)::BIGINT
        FROM base_employment b
        WHERE b.report_year = y.report_year
    ) AS national_jobs
FROM (VALUES (2024), (2025), (2026)) y (report_year)
