SELECT * FROM search_events
UNION ALL
SELECT search_no, income_year, company_id, cause, company_name, owner_label
FROM event_details
JOIN (
    VALUES (5, 'å'), (6, 'lt'), (7, 'sveits'), (8, '0025'), (9, '100% _')
) typed (search_no, wanted) ON contains(
    lower(concat_ws(
        ' ', company_name, company_id, municipality_name, owner_label, country_name, group_name,
        group_top
    )),
    wanted
)
