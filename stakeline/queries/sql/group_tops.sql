-- Ten steps upward, cycles or not. The top is the last company to be reached for the first time.
-- The variants are the refined model under each holder key, and the basic model.
WITH RECURSIVE parents (key_variant, income_year, company_id, parent_id) AS (
    SELECT
        key_variant, income_year, company_id,
        CASE WHEN majority_type = 'no_corp' AND NOT is_public THEN top_key END
    FROM company_profiles
    UNION ALL
    SELECT
        'basic', income_year, company_id,
        CASE WHEN direct_status = 'no_corp_parent' THEN top_key END
    FROM basic_control_status
),
steps AS (
    SELECT key_variant, income_year, company_id, company_id AS reached, 0 AS step
    FROM parents
    UNION ALL
    SELECT s.key_variant, s.income_year, s.company_id, p.parent_id, s.step + 1
    FROM steps s
    JOIN parents p
        ON (p.key_variant, p.income_year, p.company_id) = (s.key_variant, s.income_year, s.reached)
    WHERE p.parent_id IS NOT NULL AND s.step < 10
),
first_visits AS (
    SELECT key_variant, income_year, company_id, reached, min(step) AS step
    FROM steps
    GROUP BY key_variant, income_year, company_id, reached
)
SELECT key_variant, income_year, company_id, arg_max(reached, step) AS group_top, max(step) AS depth
FROM first_visits
GROUP BY key_variant, income_year, company_id
