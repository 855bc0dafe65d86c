-- The refined model's changes, under both holder keys.
WITH year_before AS (
    SELECT key_variant, income_year + 1 AS income_year, company_id, t AS was
    FROM refined_tops t
)
SELECT
    key_variant,
    income_year,
    company_id,
    was.top_kind AS prev_kind,
    top_kind AS curr_kind,
    was.group_top AS prev_group_top,
    group_top,
    depth,
    CASE
        WHEN own_top_key IS DISTINCT FROM was.own_top_key THEN 'sold_here'
        WHEN group_top <> was.group_top THEN 'inherited_from_above'
        WHEN group_top_key IS DISTINCT FROM was.group_top_key THEN 'sold_at_top'
        ELSE 'threshold_drift'
    END AS locus
FROM refined_tops
JOIN year_before USING (key_variant, income_year, company_id)
WHERE income_year IN (2024, 2025) AND top_kind <> was.top_kind
