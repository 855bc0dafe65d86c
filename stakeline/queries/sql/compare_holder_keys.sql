SELECT
    key_variant,
    income_year,
    count(*) AS into_foreign,
    count(*) FILTER (locus = 'threshold_drift') AS drift
FROM refined_changes
WHERE curr_kind = 'foreign'
GROUP BY key_variant, income_year
