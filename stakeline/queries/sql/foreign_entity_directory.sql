SELECT
    company_id,
    company_name,
    foreign_law_country_code AS law_country,
    regexp_replace(upper(replace(company_name, 'ß', '')), '[^A-Z0-9ÆØÅÄÖÜ]', '', 'g') AS name_key
FROM entity_snapshot
WHERE legal_form = 'UTLA'
