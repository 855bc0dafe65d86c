WITH yearly_jobs AS (
    SELECT company_id, report_year, COALESCE(sum(employees), 0) / 2 AS jobs
    FROM employment_snapshots
    WHERE has_employees
    GROUP BY company_id, report_year
),
domestic AS (
    SELECT
        income_year,
        left(industry_code, 2) AS industry,
        earlier.jobs AS jobs_then,
        COALESCE(later.jobs, 0) AS jobs_now
    FROM refined_control_nodes n
    JOIN entity_snapshot USING (company_id)
    JOIN yearly_jobs earlier
        ON earlier.company_id = n.company_id AND earlier.report_year = income_year
    LEFT JOIN yearly_jobs later ON later.company_id = n.company_id AND later.report_year = 2026
    WHERE node_kind <> 'listed' AND n.company_id NOT IN (
        SELECT company_id FROM refined_control_chain WHERE top_kind = 'foreign'
    )
),
acquired AS (
    SELECT income_year, company_id, left(industry_code, 2) AS industry, jobs_before, jobs_2026
    FROM event_employment
    LEFT JOIN entity_snapshot USING (company_id)
    WHERE jobs_before > 0
)
SELECT
    a.*,
    count(jobs_then) AS peers,
    any_value(jobs_before) * sum(jobs_now) / sum(jobs_then) AS expected_jobs
FROM acquired a
LEFT JOIN domestic d
    ON d.income_year = a.income_year
    AND d.industry = a.industry
    AND jobs_then BETWEEN jobs_before / 2 AND jobs_before * 2
GROUP BY ALL
