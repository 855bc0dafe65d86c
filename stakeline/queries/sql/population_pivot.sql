SELECT
    CASE
        WHEN region_level = 'municipality' THEN 'k:' || municipality
        WHEN region_level = 'county' THEN 'f:' || county
        WHEN tax_zone IN ('II', 'III', 'IV', 'IVa', 'V') THEN format('z:{}:{}', county, tax_zone)
        ELSE format('z:{}:{}', county, IF(tax_zone = 'partial', 'delt', 'I/Ia'))
    END AS region_key,
    (sum(companies) FILTER (income_year = 2024))::BIGINT AS companies_2024,
    (sum(employer_companies) FILTER (income_year = 2024))::BIGINT AS employer_companies_2024,
    (sum(owners) FILTER (income_year = 2024))::BIGINT AS owners_2024,
    (sum(employer_owners) FILTER (income_year = 2024))::BIGINT AS employer_owners_2024,
    (sum(companies) FILTER (income_year = 2025))::BIGINT AS companies_2025,
    (sum(employer_companies) FILTER (income_year = 2025))::BIGINT AS employer_companies_2025,
    (sum(owners) FILTER (income_year = 2025))::BIGINT AS owners_2025,
    (sum(employer_owners) FILTER (income_year = 2025))::BIGINT AS employer_owners_2025
FROM population_counts
JOIN known_counties USING (county)
GROUP BY region_key
