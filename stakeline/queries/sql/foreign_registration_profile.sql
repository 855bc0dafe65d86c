SELECT
    legal_form,
    count(*) AS entities,
    count(foreign_registration_number) AS with_number,
    count(foreign_law_country_code) AS with_law_country
FROM entity_snapshot
WHERE COALESCE(foreign_registration_number, foreign_law_country_code) IS NOT NULL
GROUP BY legal_form
ORDER BY entities DESC, legal_form NULLS LAST
LIMIT 8
