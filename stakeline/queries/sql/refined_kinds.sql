-- The refined model's kind of direct control, under both holder keys.
SELECT
    *,
    CASE
        WHEN is_public THEN 'listed'
        WHEN majority_type = 'no_corp' THEN 'walk'
        WHEN majority_type = 'foreign' THEN 'foreign'
        WHEN majority_type = 'no_person' THEN 'synthetic_person'
        WHEN foreign_block > 0.5 THEN 'foreign'
        WHEN person_block > 0.5 THEN 'synthetic_person'
        WHEN corporate_block > 0.5 THEN 'jv_corporates'
        ELSE 'dispersed'
    END AS node_kind
FROM company_profiles
