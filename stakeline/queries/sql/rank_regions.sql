WITH ranked AS (
    SELECT
        *,
        row_number() OVER (peers ORDER BY relative_value DESC, region_code) AS from_top,
        row_number() OVER (peers ORDER BY relative_value, region_code DESC) AS from_bottom
    FROM region_metrics
    JOIN region_numerators USING (region_level, region_code)
    WHERE relative_value IS NOT NULL AND (region_level <> 'municipality' OR events >= 3)
    WINDOW peers AS (PARTITION BY region_level, metric)
)
SELECT
    region_level,
    metric,
    region_code,
    from_top::INTEGER AS region_rank,
    IF(region_level <> 'municipality', 'all', IF(from_top <= 8, 'top', 'bottom')) AS list_name,
    absolute_value,
    relative_value,
    events
FROM ranked
WHERE region_level <> 'municipality' OR least(from_top, from_bottom) <= 8
