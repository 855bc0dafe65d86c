WITH counted AS (
    SELECT
        year_filter, cause_filter, employers_only,
        count(company_id) AS events,
        count(*) FILTER (is_employer) AS employer_events,
        count(DISTINCT (owner_label, owner_country)) FILTER (company_id IS NOT NULL) AS owners,
        count(DISTINCT owner_label) FILTER (cause = 'move') AS movers,
        COALESCE(sum(jobs_before), 0) AS jobs_before,
        COALESCE(sum(jobs_2026), 0) AS jobs_after,
        COALESCE(sum(aid) FILTER (is_first_of_company), 0)::BIGINT AS aid
    FROM dashboard_selections
    LEFT JOIN selected_events USING (year_filter, cause_filter, employers_only)
    GROUP BY year_filter, cause_filter, employers_only
)
SELECT
    counted.*,
    events / all_companies AS company_share,
    owners / all_owners AS owner_share,
    aid / all_aid AS aid_share,
    (jobs_after / NULLIF(jobs_before, 0) - 1) * 100 AS growth_pct,
    area_growth AS national_growth_pct,
    growth_pct - area_growth AS growth_gap
FROM counted
LEFT JOIN (SELECT * FROM area_bases WHERE area = 'all')
    USING (year_filter, cause_filter, employers_only)
