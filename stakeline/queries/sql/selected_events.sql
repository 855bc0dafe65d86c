-- Every event, with its jobs, in every selection that keeps it.
SELECT
    *,
    row_number() OVER (
        PARTITION BY year_filter, cause_filter, employers_only, company_id ORDER BY income_year
    ) = 1 AS is_first_of_company
FROM build_report_events
JOIN event_employment USING (income_year, company_id)
JOIN dashboard_selections
    ON list_contains(years, income_year)
    AND cause_filter IN ('all', cause)
    AND (is_employer OR NOT employers_only)
