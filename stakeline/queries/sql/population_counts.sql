WITH at_each_level AS (
    SELECT
        u.* EXCLUDE (municipality),
        unnest(['municipality', 'county_zone', 'county']) AS region_level,
        unnest([COALESCE(z.tax_zone, 'I'), COALESCE(z.tax_zone, 'I'), NULL]) AS tax_zone,
        unnest([u.municipality, NULL, NULL]) AS municipality
    FROM holder_universe u
    LEFT JOIN build_tax_zones z ON z.municipality = u.municipality
)
SELECT
    income_year, region_level, county, tax_zone, municipality,
    count(DISTINCT company_id) AS companies,
    count(DISTINCT company_id) FILTER (has_employees) AS employer_companies,
    count(DISTINCT holder_key) AS owners,
    count(DISTINCT holder_key) FILTER (has_employees) AS employer_owners
FROM at_each_level
GROUP BY income_year, region_level, county, tax_zone, municipality
