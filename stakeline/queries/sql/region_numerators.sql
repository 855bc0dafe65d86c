SELECT region_level, region_code, events, owners, aid, jobs_before, jobs_after
FROM region_totals
WHERE year_filter = 'all' AND cause_filter = 'all' AND NOT employers_only
