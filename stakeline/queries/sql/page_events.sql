SELECT
    sort_order, row_no, IF(row_no <= 60, 1, 2) AS page_no, total_rows,
    income_year, company_id, company_name, jobs_2026, change_pct
FROM ordered_events
WHERE row_no <= 160
