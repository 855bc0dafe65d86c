WITH zoned AS (
    SELECT
        e.*,
        municipality_name,
        IF(municipality = '', '', COALESCE(d.tax_zone, 'I/Ia')) AS tax_zone
    FROM build_report_events e
    LEFT JOIN municipality_dimension d USING (municipality)
)
SELECT
    income_year,
    company_id,
    COALESCE(municipality_name, '') AS municipality_name,
    COALESCE(county_name, '') AS county_name,
    tax_zone,
    COALESCE(rate.caption, '') AS zone_rate,
    COALESCE(country.caption, NULLIF(owner_country, ''), 'Ukjent') AS country_name,
    list_sort(ARRAY(
        SELECT DISTINCT work_zone
        FROM staffed_zones s
        WHERE s.company_id = zoned.company_id AND work_zone <> zoned.tax_zone
    )) AS other_zones
FROM zoned
LEFT JOIN known_counties USING (county)
LEFT JOIN code_labels rate ON rate.code_list = 'zone_rate' AND rate.code = tax_zone
LEFT JOIN code_labels country ON country.code_list = 'country' AND country.code = owner_country
