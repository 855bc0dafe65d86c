WITH listed_names AS (
    SELECT tax_zone, county, unnest(string_split(municipality_names, ',')) AS listed_name
    FROM zone_rules
)
SELECT m.municipality, m.municipality_name, COALESCE(min(r.tax_zone), 'I') AS tax_zone
FROM municipalities m
LEFT JOIN listed_names r
    ON r.county = m.municipality[1:2]
    AND upper(regexp_replace(r.listed_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        = upper(m.municipality_name)
WHERE m.municipality <> '2100'
GROUP BY m.municipality, m.municipality_name
