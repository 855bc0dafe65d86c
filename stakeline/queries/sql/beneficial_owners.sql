WITH RECURSIVE private_companies AS (
    SELECT income_year, company_id FROM refined_control_nodes WHERE node_kind <> 'listed'
),
steps AS (
    SELECT
        h.income_year, h.company_id, holder_key, holder_type, stake,
        holder_type = 'no_corp' AND parent.company_id IS NOT NULL AS passes
    FROM stable_holders h
    JOIN private_companies USING (income_year, company_id)
    LEFT JOIN private_companies parent
        ON parent.income_year = h.income_year AND parent.company_id = holder_key
    WHERE holder_key IS NOT NULL AND stake > 0
),
paths AS (
    SELECT *, 0 AS depth FROM steps
    UNION ALL
    SELECT
        p.income_year, p.company_id, s.holder_key, s.holder_type, sum(p.stake * s.stake), s.passes,
        depth + 1
    FROM paths p
    JOIN steps s ON s.income_year = p.income_year AND s.company_id = p.holder_key
    WHERE p.passes AND depth < 10
    GROUP BY ALL
)
SELECT
    income_year,
    company_id,
    holder_key AS owner_key,
    sum(stake) AS interest,
    COALESCE(sum(stake) FILTER (depth = 0), 0) AS direct_stake,
    COALESCE(sum(stake) FILTER (holder_type = 'foreign'), 0) AS foreign_interest,
    min(depth) AS min_depth
FROM paths
WHERE NOT passes
GROUP BY ALL
HAVING interest > 0.250001
