SELECT region_level, region_code, metric, absolute_value, relative_value
FROM region_metrics_all_filters
WHERE year_filter = 'all' AND cause_filter = 'all' AND NOT employers_only
