SELECT
    income_year,
    count(*) AS foreign_tops,
    count(linked_id) AS linked,
    count(owner_country) AS with_country
FROM (
    SELECT DISTINCT income_year, group_top AS company_id
    FROM basic_control_chain
    WHERE ultimate = 'foreign'
)
LEFT JOIN link_foreign_owner USING (income_year, company_id)
GROUP BY income_year
