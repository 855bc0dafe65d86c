WITH searchable AS (
    SELECT
        *,
        lower(concat_ws(
            ' ', company_name, company_id, municipality_name, owner_label, country_name,
            group_name, group_top
        )) AS words
    FROM event_details
),
tried AS (
    SELECT
        *,
        unnest([1, 2, 3, 4]) AS search_no,
        unnest([
            contains(words, 'holding'),
            contains(words, 'ø') AND income_year = 2025 AND cause = 'sale',
            contains(words, 'f. 19') AND is_employer,
            county = '02'
        ]) AS is_found
    FROM searchable
)
SELECT search_no, income_year, company_id, cause, company_name, owner_label
FROM tried
WHERE is_found
