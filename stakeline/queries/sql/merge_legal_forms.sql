SELECT
    COALESCE(s.company_id, n.company_id) AS company_id,
    IF(s.company_id IS NULL, n.legal_form, s.legal_form) AS legal_form,
    s.company_id IS NULL AS from_fallback
FROM entity_snapshot s
FULL JOIN flat_entities n ON n.company_id = s.company_id
