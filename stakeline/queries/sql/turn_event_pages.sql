SELECT sort_order, row_no, (row_no + 139) // 100 AS page_no, income_year, company_id, company_name
FROM ordered_events
WHERE page_no <= 3
