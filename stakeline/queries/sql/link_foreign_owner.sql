WITH largest AS (
    SELECT DISTINCT ON (income_year, company_id)
        *,
        regexp_replace(upper(replace(holder_name, 'ß', '')), '[^A-Z0-9ÆØÅÄÖÜ]', '', 'g') AS spelt
    FROM strict_holders
    JOIN basic_control_status USING (income_year, company_id)
    WHERE holder_type = 'foreign' AND direct_status LIKE 'foreign%'
    ORDER BY holder_rank
),
first_of_name AS (
    SELECT DISTINCT ON (name_key) * FROM foreign_entity_directory ORDER BY company_id
)
SELECT
    h.income_year,
    h.company_id,
    h.holder_name AS owner_name,
    h.country AS owner_country,
    h.stake AS owner_stake,
    COALESCE(by_id.company_id, by_name.company_id) AS linked_id,
    COALESCE(by_id.law_country, by_name.law_country) AS linked_country
FROM largest h
LEFT JOIN foreign_entity_directory by_id ON by_id.company_id = h.holder_key
LEFT JOIN first_of_name by_name ON by_name.name_key = h.spelt
