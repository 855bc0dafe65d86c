WITH issuers AS (
    SELECT income_year, company_id FROM stable_holders GROUP BY ALL HAVING sum(shares) > 0
),
compared AS (
    SELECT * FROM issuers WHERE income_year IN (2024, 2025)
    INTERSECT
    SELECT income_year + 1, company_id FROM issuers
),
stakes AS (
    SELECT
        income_year, company_id, holder_key,
        COALESCE(was.stake, 0) AS prev_stake, COALESCE(h.stake, 0) AS stake
    FROM stable_holders h
    FULL JOIN (SELECT * REPLACE (income_year + 1 AS income_year) FROM stable_holders) was
        USING (income_year, company_id, holder_key)
),
limits (threshold_label, threshold) AS (
    VALUES ('t_0100', 0.1), ('t_0333', 0.333), ('t_0500', 0.5), ('t_0667', 0.667), ('t_0900', 0.9)
),
passed AS (
    SELECT
        income_year, company_id, holder_key, threshold_label,
        CASE WHEN stake > threshold THEN 'up' ELSE 'down' END AS crossing_direction,
        holder_id, prev_stake, stake
    FROM stakes
    JOIN compared USING (income_year, company_id)
    JOIN (SELECT DISTINCT stable_key AS holder_key, holder_id FROM classify_holdings)
        USING (holder_key)
    JOIN limits ON (prev_stake > threshold) <> (stake > threshold)
)
SELECT *, EXISTS (
    SELECT 1 FROM threshold_crossings f
    WHERE f.income_year = passed.income_year AND f.company_id = passed.company_id
        AND f.holder_id = passed.holder_id AND f.threshold_label = passed.threshold_label
        AND f.crossing_direction = passed.crossing_direction
) AS in_feed
FROM passed
