SELECT company_id, TRUE AS has_public_form
FROM merge_legal_forms
WHERE legal_form = 'ASA'
UNION
SELECT company_id, legal_form IS NOT DISTINCT FROM 'ASA'
FROM listed_companies
LEFT JOIN merge_legal_forms USING (company_id)
WHERE company_id IS NOT NULL
