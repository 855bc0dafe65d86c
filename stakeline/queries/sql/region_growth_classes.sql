WITH scaled AS (
    SELECT
        region_level,
        region_code,
        relative_value,
        COALESCE(
            NULLIF(quantile_cont(abs(relative_value), 0.9) OVER (PARTITION BY region_level), 0), 1
        ) AS extent
    FROM region_metrics
    WHERE metric = 'growth'
)
SELECT
    *,
    list_sum([
        (extent * edge < relative_value)::INTEGER
        FOR edge IN [-0.66, -0.33, -0.05, 0.05, 0.33, 0.66]
    ])::INTEGER AS map_class
FROM scaled
