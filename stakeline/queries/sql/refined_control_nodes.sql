SELECT
    income_year, company_id, top_key, top_type, top_stake,
    foreign_block, person_block, corporate_block, node_kind
FROM refined_kinds
WHERE key_variant = 'first_name_dob'
