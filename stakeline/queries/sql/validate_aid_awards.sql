WITH fields AS (
    SELECT
        award_id,
        scheme_id,
        unnest(['award_date', 'received_date', 'amount']) AS field_name,
        unnest([award_date, received_date, amount]) AS raw_value,
        unnest([awarded_on IS NULL, received_on IS NULL, amount_value IS NULL]) AS has_no_value,
        scheme_name IS NOT NULL AS blocks_load
    FROM parsed_awards
)
SELECT * EXCLUDE (has_no_value)
FROM fields
WHERE has_no_value AND trim(raw_value, ' ') <> ''
