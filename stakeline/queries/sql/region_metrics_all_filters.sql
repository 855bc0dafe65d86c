WITH grown AS (
    SELECT
        *,
        CASE WHEN jobs_before > 0 THEN (jobs_after / jobs_before - 1) * 100 END AS growth,
        CASE WHEN base_before > 0 THEN (base_after / base_before - 1) * 100 END AS base_growth
    FROM region_totals
)
SELECT
    year_filter, cause_filter, employers_only, region_level, region_code,
    unnest(['companies', 'owners', 'aid', 'jobs', 'growth']) AS metric,
    unnest([events, owners, aid, jobs_after, growth]::DOUBLE[]) AS absolute_value,
    unnest([
        events / NULLIF(all_companies, 0),
        owners / NULLIF(all_owners, 0),
        aid / NULLIF(all_aid, 0),
        jobs_after / NULLIF(base_after / year_count, 0),
        growth - base_growth
    ]) AS relative_value
FROM grown
