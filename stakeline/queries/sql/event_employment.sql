SELECT
    income_year,
    company_id,
    COALESCE(sum(h.employees) FILTER (report_year = 2024), 0) AS jobs_2024,
    COALESCE(sum(h.employees) FILTER (report_year = 2025), 0) AS jobs_2025,
    COALESCE(sum(h.employees) FILTER (report_year = 2026), 0) AS jobs_2026,
    IF(income_year = 2024, jobs_2024, jobs_2025) AS jobs_before,
    CASE WHEN jobs_before > 0 THEN (jobs_2026 / jobs_before - 1) * 100 END AS change_pct,
    has_employees OR jobs_2024 > 0 OR jobs_2025 > 0 OR jobs_2026 > 0 AS is_employer
FROM build_report_events
LEFT JOIN employment_history h USING (company_id)
GROUP BY income_year, company_id, has_employees
