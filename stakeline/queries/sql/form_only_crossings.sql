SELECT income_year, threshold_label, crossing_direction, count(*) AS crossings
FROM threshold_crossings c
WHERE income_year IN (2024, 2025)
    AND threshold_label = 't_0500'
    AND EXISTS (
        SELECT 1
        FROM classify_holdings h
        WHERE h.income_year = c.income_year
            AND h.company_id = c.company_id
            AND h.holder_id = c.holder_id
            AND h.by_form
            AND NOT h.by_country
    )
GROUP BY income_year, threshold_label, crossing_direction
