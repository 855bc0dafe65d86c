SELECT
    company_id,
    company_name,
    legal_form,
    foreign_law_country_code,
    foreign_registration_number,
    country_code
FROM entity_snapshot
WHERE legal_form = 'NUF' AND foreign_law_country_code IS NOT NULL
ORDER BY company_id
LIMIT 5
