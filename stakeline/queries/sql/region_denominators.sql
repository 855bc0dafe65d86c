SELECT region_level, region_code, all_companies, all_owners, base_before, base_after, all_aid
FROM region_totals
WHERE year_filter = 'all' AND cause_filter = 'all' AND NOT employers_only
