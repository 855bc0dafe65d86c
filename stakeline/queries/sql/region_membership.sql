-- The three regions of every municipality code in use that lies in a known county.
SELECT
    municipality,
    d.county IS NOT NULL AS in_dimension,
    unnest(['county', 'zone', 'municipality']) AS region_level,
    unnest([k.county, COALESCE(tax_zone, 'I/Ia'), municipality]) AS region_code
FROM (
    SELECT municipality FROM build_report_events
    UNION SELECT municipality FROM employment_history
    UNION SELECT municipality FROM municipality_dimension
)
JOIN known_counties k ON k.county = municipality[1:2]
LEFT JOIN municipality_dimension d USING (municipality)
