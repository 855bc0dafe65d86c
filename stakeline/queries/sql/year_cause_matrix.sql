WITH cells AS (
    SELECT
        b.*,
        count(company_id) AS events,
        count(DISTINCT (owner_label, owner_country)) FILTER (company_id IS NOT NULL) AS owners,
        COALESCE(sum(aid), 0) AS aid,
        COALESCE(sum(jobs_2026), 0) AS jobs,
        (sum(jobs_2026) / NULLIF(sum(jobs_before), 0) - 1) * 100 AS growth
    FROM area_bases b
    LEFT JOIN (SELECT *, unnest(['all', county]) AS area FROM selected_events)
        USING (year_filter, cause_filter, employers_only, area)
    WHERE year_filter <> 'all' AND cause_filter <> 'all' AND NOT employers_only
    GROUP BY ALL
)
SELECT
    area,
    year_filter::INTEGER AS income_year,
    cause_filter AS cause,
    unnest(['companies', 'owners', 'aid', 'jobs', 'growth']) AS metric,
    unnest([events, owners, aid, jobs, growth]::DOUBLE[]) AS absolute_value,
    unnest([
        events / all_companies,
        owners / all_owners,
        aid / all_aid,
        jobs / all_jobs,
        growth - area_growth
    ]) AS relative_value
FROM cells
