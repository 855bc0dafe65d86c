SELECT 'county' AS region_level, county AS region_code, county_name AS region_name
FROM known_counties
UNION
SELECT 'zone', tax_zone, tax_zone FROM municipality_dimension
UNION
SELECT 'municipality', municipality, municipality_name FROM municipality_dimension
