-- The title-cased form of every name that the report shows.
WITH shown (written) AS (
    SELECT holder_name FROM holdings
    UNION SELECT company_name FROM entity_snapshot
    UNION SELECT company_name FROM flat_entities
    UNION SELECT municipality_name FROM flat_entities
)
SELECT
    written,
    COALESCE(array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(written, '\pL+|\PL+')], ''
    ), '') AS titled
FROM shown
WHERE written IS NOT NULL
