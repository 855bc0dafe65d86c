-- Rounded in whole numbers, so that halves are exact.
SELECT
    income_year,
    count(*) AS companies,
    (20000 * count(*) FILTER (foreign_share > 0) + companies) // (2 * companies) / 100 AS pct_any,
    (20000 * count(*) FILTER (foreign_share >= 0.5) + companies) // (2 * companies) / 100
        AS pct_majority,
    (200000 * count(*) FILTER (utla_share > 0) + companies) // (2 * companies) / 1000 AS pct_utla
FROM direct_foreign_share
GROUP BY income_year
