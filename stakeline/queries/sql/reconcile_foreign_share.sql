WITH pairs AS (
    SELECT s.*, CASE WHEN isfinite(share_foreign) THEN share_foreign END AS estimate
    FROM comparison_panel
    JOIN direct_foreign_share s USING (income_year, company_id)
)
SELECT
    income_year,
    count(company_id) AS matched,
    NULLIF(round(corr(estimate, country_share), 4), 'NaN') AS corr_country,
    NULLIF(round(corr(estimate, foreign_share), 4), 'NaN') AS corr_total,
    count(*) FILTER (abs(estimate - country_share) < 0.0001) AS agree_country,
    count(*) FILTER (abs(estimate - foreign_share) < 0.0001) AS agree_total,
    count(*) FILTER (foreign_share >= 0.5 AND estimate < 0.5) AS missed_majorities
FROM (VALUES (2024), (2025)) years (income_year)
LEFT JOIN pairs USING (income_year)
GROUP BY income_year
