SELECT
    income_year, company_id, top_key, top_type, top_name, top_country, top_stake,
    foreign_block, person_block,
    CASE
        WHEN is_public THEN 'excluded_asa_vps'
        WHEN majority_type = 'foreign' THEN 'foreign_single'
        WHEN foreign_block > 0.5 THEN 'foreign_sum'
        WHEN majority_type = 'no_corp' THEN 'no_corp_parent'
        WHEN majority_type = 'no_person' THEN 'no_person_top'
        WHEN majority_type = 'no_other' THEN 'no_other_top'
        ELSE 'dispersed'
    END AS direct_status,
    CASE
        WHEN top_stake > 0.9 THEN 'gt_90'
        WHEN top_stake >= 2 / 3 THEN 'ge_2_3'
        WHEN top_stake > 0.5 THEN 'gt_50'
        WHEN top_stake > 1 / 3 THEN 'gt_1_3'
        ELSE 'le_1_3'
    END AS tier
FROM company_profiles
WHERE key_variant = 'old_key'
