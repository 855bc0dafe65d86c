-- One step at a time, until the next company has been seen before or has no parent.
WITH RECURSIVE trails AS (
    SELECT income_year, company_id, [company_id] AS seen, own_top_key AS next_id
    FROM refined_control_chain
    WHERE top_kind = 'walk'
    UNION ALL
    SELECT t.income_year, t.company_id, t.seen || [t.next_id], n.top_key
    FROM trails t
    JOIN refined_control_nodes n ON n.income_year = t.income_year AND n.company_id = t.next_id
    WHERE n.node_kind = 'walk' AND list_position(t.seen, t.next_id) IS NULL
),
whole_trails AS (
    SELECT DISTINCT ON (income_year, company_id) *, list_position(seen, next_id) AS rejoins_at
    FROM trails
    ORDER BY len(seen) DESC
)
SELECT
    income_year,
    company_id,
    CASE
        WHEN rejoins_at = 1 THEN 'on_cycle'
        WHEN rejoins_at > 1 THEN 'below_cycle'
        ELSE 'too_deep'
    END AS reason,
    IF(rejoins_at IS NULL, next_id, list_min(seen[rejoins_at:])) AS end_id,
    COALESCE(rejoins_at - 1, len(seen))::INTEGER AS distance,
    (len(seen) - rejoins_at + 1)::INTEGER AS cycle_length
FROM whole_trails
