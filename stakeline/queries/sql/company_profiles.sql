-- The first-ranked holder and the blocks of every company-year, under both holder keys.
WITH both_keys AS (
    SELECT 'old_key' AS key_variant, * FROM strict_holders
    UNION ALL
    SELECT 'first_name_dob', * FROM stable_holders
),
blocks AS (
    SELECT
        key_variant,
        income_year,
        company_id,
        CASE WHEN sum(shares) > 0 THEN sum(shares) END AS issued,
        COALESCE(sum(shares) FILTER (holder_type = 'foreign') / issued, 0) AS foreign_block,
        COALESCE(sum(shares) FILTER (holder_type = 'no_person') / issued, 0) AS person_block,
        COALESCE(sum(shares) FILTER (holder_type = 'no_corp') / issued, 0) AS corporate_block
    FROM both_keys
    GROUP BY key_variant, income_year, company_id
)
SELECT
    blocks.*,
    holder_key AS top_key,
    holder_type AS top_type,
    holder_name AS top_name,
    country AS top_country,
    stake AS top_stake,
    CASE WHEN stake > 0.5 THEN holder_type END AS majority_type,
    company_id IN (SELECT company_id FROM public_companies) AS is_public
FROM blocks
JOIN both_keys USING (key_variant, income_year, company_id)
WHERE holder_rank = 1
