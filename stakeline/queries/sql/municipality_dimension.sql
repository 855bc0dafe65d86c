WITH staffed AS (
    SELECT municipality, COALESCE(sum(employees), 0)::BIGINT AS jobs
    FROM employment_snapshots
    WHERE snapshot_date = DATE '2026-09-28' AND has_employees
    GROUP BY municipality
),
aided AS (
    SELECT municipality, round_even(sum(aid), 0)::BIGINT AS aid
    FROM aid_by_recipient
    JOIN flat_entities USING (company_id)
    GROUP BY municipality
),
named AS (
    SELECT municipality, min(municipality_name) AS written
    FROM flat_entities
    GROUP BY municipality
)
SELECT
    municipality,
    county,
    COALESCE(titled, municipality) AS municipality_name,
    COALESCE(published_zone, 'I/Ia') AS tax_zone,
    jobs,
    aid
FROM (SELECT * FROM staffed FULL JOIN aided USING (municipality))
JOIN known_counties ON county = municipality[1:2]
LEFT JOIN named USING (municipality)
LEFT JOIN titled_names USING (written)
LEFT JOIN published_zones USING (municipality)
