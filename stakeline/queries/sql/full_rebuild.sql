WITH located AS (SELECT * FROM event_jobs_by_location WHERE municipality IS NOT NULL)
SELECT
    (SELECT count(*) FROM build_report_events) AS events,
    (SELECT COALESCE(sum(aid), 0)::BIGINT FROM build_report_events) AS event_aid,
    (SELECT count(DISTINCT company_id) FROM located) AS located_companies,
    (SELECT COALESCE(sum(employees), 0)::BIGINT FROM located) AS located_jobs,
    (SELECT count(*) FROM municipality_dimension) AS municipality_count,
    (SELECT COALESCE(sum(jobs), 0)::BIGINT FROM municipality_dimension) AS national_jobs,
    (SELECT COALESCE(sum(aid), 0)::BIGINT FROM municipality_dimension) AS national_aid,
    (
        SELECT COALESCE(sum(companies_2025), 0)::BIGINT
        FROM population_pivot
        WHERE region_key LIKE 'f:%'
    ) AS companies_2025,
    (SELECT COALESCE(sum(employees), 0) FROM employment_history WHERE report_year = 2026)
        AS cohort_jobs_2026,
    (SELECT COALESCE(sum(employees), 0) FROM base_employment WHERE report_year = 2026)
        AS base_jobs_2026
