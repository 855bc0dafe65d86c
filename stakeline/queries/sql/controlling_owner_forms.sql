SELECT
    income_year,
    CASE
        WHEN legal_form IN ('UTLA', 'NUF') THEN legal_form
        WHEN owner_key LIKE 'P|%' THEN 'person'
        WHEN owner_key LIKE 'L|%' THEN 'serial_number'
        WHEN owner_key LIKE 'F|%' THEN 'name_only'
        ELSE 'other_entity'
    END AS owner_form,
    count(*) AS events,
    count(DISTINCT group_top) AS group_tops,
    count(DISTINCT owner_key) AS owners
FROM passages
LEFT JOIN merge_legal_forms f ON f.company_id = owner_key
GROUP BY income_year, owner_form
