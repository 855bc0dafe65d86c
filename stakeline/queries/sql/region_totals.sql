-- Numerators and denominators of every region in every selection.
WITH by_office AS (
    SELECT
        year_filter, cause_filter, employers_only, region_level, region_code,
        count(*) AS events,
        count(DISTINCT (owner_label, owner_country)) AS owners,
        sum(aid) FILTER (is_first_of_company) AS aid
    FROM selected_events
    JOIN region_membership USING (municipality)
    GROUP BY ALL
),
by_workplace AS (
    SELECT
        year_filter, cause_filter, employers_only, region_level, region_code,
        sum(h.employees) FILTER (report_year = income_year) AS jobs_before,
        sum(h.employees) FILTER (report_year = 2026) AS jobs_after
    FROM employment_history h
    JOIN region_membership USING (municipality)
    JOIN selected_events USING (company_id)
    GROUP BY ALL
),
yearly_counts AS (
    SELECT
        MAP {'k': 'municipality', 'f': 'county', 'z': 'zone'}[region_key[1]] AS region_level,
        IF(region_key[1] = 'z', region_key[6:], region_key[3:]) AS region_code,
        unnest([2024, 2024, 2025, 2025]) AS income_year,
        unnest([FALSE, TRUE, FALSE, TRUE]) AS employers_only,
        unnest([companies_2024, employer_companies_2024, companies_2025, employer_companies_2025])
            AS companies,
        unnest([owners_2024, employer_owners_2024, owners_2025, employer_owners_2025]) AS owners
    FROM population_pivot
),
populations AS (
    SELECT
        year_filter, cause_filter, employers_only, region_level, region_code,
        sum(companies) AS all_companies,
        sum(owners) AS all_owners
    FROM yearly_counts
    JOIN dashboard_selections USING (employers_only)
    WHERE list_contains(years, income_year)
    GROUP BY ALL
),
all_jobs AS (
    SELECT
        region_level,
        region_code,
        sum(IF(report_year = 2024, employees, 0)) AS in_2024,
        sum(IF(report_year = 2025, employees, 0)) AS in_2025,
        sum(IF(report_year = 2026, employees, 0)) AS in_2026
    FROM base_employment
    JOIN region_membership USING (municipality)
    WHERE in_dimension
    GROUP BY ALL
),
all_awards AS (
    SELECT region_level, region_code, sum(aid) AS all_aid
    FROM municipality_dimension
    JOIN region_membership USING (municipality)
    GROUP BY ALL
),
cells AS (
    SELECT *, unnest((SELECT list(r) FROM report_regions r), recursive := TRUE)
    FROM dashboard_selections
)
SELECT
    year_filter, cause_filter, employers_only, region_level, region_code,
    len(years) AS year_count,
    COALESCE(events, 0) AS events,
    COALESCE(owners, 0) AS owners,
    COALESCE(aid, 0)::BIGINT AS aid,
    COALESCE(jobs_before, 0) AS jobs_before,
    COALESCE(jobs_after, 0) AS jobs_after,
    COALESCE(all_companies, 0)::BIGINT AS all_companies,
    COALESCE(all_owners, 0)::BIGINT AS all_owners,
    COALESCE(IF(2024 IN years, in_2024, 0) + IF(2025 IN years, in_2025, 0), 0) AS base_before,
    COALESCE(in_2026, 0) * len(years) AS base_after,
    COALESCE(all_aid, 0)::BIGINT AS all_aid
FROM cells
LEFT JOIN by_office USING (year_filter, cause_filter, employers_only, region_level, region_code)
LEFT JOIN by_workplace USING (year_filter, cause_filter, employers_only, region_level, region_code)
LEFT JOIN populations USING (year_filter, cause_filter, employers_only, region_level, region_code)
LEFT JOIN all_jobs USING (region_level, region_code)
LEFT JOIN all_awards USING (region_level, region_code)
