-- The denominators of every county, and of all counties together, in every selection.
SELECT
    year_filter, cause_filter, employers_only,
    COALESCE(region_code, 'all') AS area,
    NULLIF(sum(all_companies), 0) AS all_companies,
    NULLIF(sum(all_owners), 0) AS all_owners,
    NULLIF(sum(all_aid), 0) AS all_aid,
    NULLIF(sum(base_after), 0) AS all_jobs,
    (sum(base_after) / NULLIF(sum(base_before), 0) - 1) * 100 AS area_growth
FROM region_totals
WHERE region_level = 'county'
GROUP BY year_filter, cause_filter, employers_only, ROLLUP (region_code)
