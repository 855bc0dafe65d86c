WITH flagged AS (
    SELECT
        h.*,
        f.legal_form AS holder_form,
        (h.country NOT IN ('NO', 'NOR')) IS TRUE AS by_country,
        (f.legal_form IN ('NUF', 'UTLA')) IS TRUE AS by_form,
        regexp_replace(upper(replace(holder_name, 'ß', '')), '[^A-Z0-9ÆØÅÄÖÜ]', '', 'g') AS spelt,
        upper(regexp_extract(holder_name, '[^ ]+')) AS given_name
    FROM cleaned_holdings h
    LEFT JOIN merge_legal_forms f ON f.company_id = h.holder_id
)
SELECT
    * EXCLUDE (spelt, given_name),
    IF(
        by_country OR by_form,
        'foreign',
        CASE length(holder_id) WHEN 9 THEN 'no_corp' WHEN 4 THEN 'no_person' ELSE 'no_other' END
    ) AS holder_type,
    CASE length(holder_id)
        WHEN 9 THEN holder_id
        WHEN 4 THEN format('P|{}|{}', holder_name, holder_id)
        ELSE format('F|{}|{}', COALESCE(holder_id, ''), spelt)
    END AS strict_key,
    CASE length(holder_id)
        WHEN 9 THEN holder_id
        WHEN 4 THEN format('P|{}|{}', given_name, holder_id)
        ELSE COALESCE('L|' || holder_id, 'F|' || spelt)
    END AS stable_key
FROM flagged
