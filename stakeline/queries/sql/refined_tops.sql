-- The refined model's chains, under both holder keys.
SELECT
    g.*,
    COALESCE(head.node_kind, IF(p.has_public_form, 'listed', 'external_not_in_register'))
        AS top_kind,
    own.top_key AS own_top_key,
    head.top_key AS group_top_key
FROM group_tops g
JOIN refined_kinds own USING (key_variant, income_year, company_id)
LEFT JOIN refined_kinds head
    ON head.key_variant = g.key_variant
    AND head.income_year = g.income_year
    AND head.company_id = g.group_top
LEFT JOIN public_companies p ON p.company_id = g.group_top
