-- The events with their jobs and places.
SELECT *
FROM build_report_events
JOIN event_employment USING (income_year, company_id)
JOIN event_places USING (income_year, company_id)
