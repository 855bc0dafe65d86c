WITH classes (top_status, ultimate) AS (
    VALUES
        ('foreign_single', 'foreign'),
        ('foreign_sum', 'foreign'),
        ('dispersed', 'domestic_dispersed_top'),
        ('excluded_asa_vps', 'domestic_listed_top'),
        ('parent_asa', 'domestic_listed_top'),
        ('no_corp_parent', 'chain_cut'),
        ('no_person_top', 'domestic'),
        ('no_other_top', 'domestic'),
        ('parent_not_in_aksjebok', 'domestic')
),
tops AS (
    SELECT
        g.* EXCLUDE (key_variant),
        COALESCE(s.direct_status, IF(p.has_public_form, 'parent_asa', 'parent_not_in_aksjebok'))
            AS top_status
    FROM group_tops g
    LEFT JOIN basic_control_status s ON s.income_year = g.income_year AND s.company_id = g.group_top
    LEFT JOIN public_companies p ON p.company_id = g.group_top
    WHERE key_variant = 'basic' AND g.company_id NOT IN (SELECT company_id FROM public_companies)
)
SELECT tops.*, IF(top_status = 'dispersed' AND depth = 0, 'dispersed_skip', ultimate) AS ultimate
FROM tops
JOIN classes USING (top_status)
