-- Brute force: every holder name against every entry of a similar length.
WITH spellings AS (
    SELECT DISTINCT
        regexp_replace(upper(replace(holder_name, 'ß', '')), '[^A-Z0-9ÆØÅÄÖÜ]', '', 'g') AS spelt
    FROM classify_holdings
    WHERE holder_type = 'foreign'
)
SELECT
    spelt AS holder_namekey,
    company_id AS linked_id,
    -- levenshtein counts bytes, so the six letters beyond ASCII get one-byte stand-ins.
    levenshtein(
        translate(spelt, 'ÆØÅÄÖÜ', 'abcdef'), translate(name_key, 'ÆØÅÄÖÜ', 'abcdef')
    )::INTEGER AS edit_distance
FROM spellings
JOIN foreign_entity_directory ON abs(length(spelt) - length(name_key)) <= 2
WHERE length(spelt) >= 10 AND length(name_key) >= 10 AND edit_distance <= 2
