SELECT
    'entity' AS record_kind,
    company_id AS record_id,
    company_name AS record_name,
    NULL::VARCHAR AS parent_id,
    legal_form,
    municipality,
    industry_code,
    deletion_date
FROM entity_snapshot
UNION ALL
SELECT
    'establishment', establishment_id, establishment_name, company_id, NULL,
    municipality, industry_code, deletion_date
FROM establishment_snapshots
WHERE snapshot_date = DATE '2025-12-31'
