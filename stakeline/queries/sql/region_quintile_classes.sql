WITH sorted AS (
    SELECT region_level, metric, list(relative_value ORDER BY relative_value) AS ascending
    FROM region_metrics
    WHERE relative_value > 0
    GROUP BY region_level, metric
),
interpolated AS (
    SELECT
        region_level,
        metric,
        [
            ascending[hundredths // 100 + 1] + (hundredths % 100) / 100
                * (ascending[(hundredths + 99) // 100 + 1] - ascending[hundredths // 100 + 1])
            FOR hundredths IN [(len(ascending) - 1) * p FOR p IN [20, 40, 60, 80]]
        ] AS breaks
    FROM sorted
)
SELECT
    region_level, region_code, metric, relative_value,
    IF(relative_value > 0, 1 + len([b FOR b IN breaks IF b < relative_value]), 0)::INTEGER
        AS map_class
FROM region_metrics
LEFT JOIN interpolated USING (region_level, metric)
WHERE metric <> 'growth'
