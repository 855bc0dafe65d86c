WITH described AS (
    SELECT
        o.*,
        mover_key,
        titled,
        COALESCE(NULLIF(array_to_string(
            [piece[1] || '.' FOR piece IN regexp_extract_all(owner_name, '[^\s\pZ-]+')], ''
        ), ''), '?') || ' f. ' AS initials
    FROM top_foreign_holder o
    LEFT JOIN match_emigrants USING (income_year, company_id)
    LEFT JOIN titled_names ON written = owner_name
)
SELECT
    income_year,
    company_id,
    IF(owner_is_person, initials || owner_key[-4:], COALESCE(titled, 'Ukjent')) AS owner_label,
    IF(NOT owner_is_person AND mover_key IS NOT NULL, initials || mover_key[-4:], owner_label)
        AS masked_label
FROM described
