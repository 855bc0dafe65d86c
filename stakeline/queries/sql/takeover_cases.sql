-- The cases of the takeover risk model: companies that began a year outside foreign control.
SELECT
    later.income_year,
    company_id,
    later.top_kind = 'foreign' AS became_foreign,
    foreign_block AS prior_foreign_block
FROM refined_control_chain earlier
JOIN refined_control_nodes USING (income_year, company_id)
JOIN refined_control_chain later USING (company_id)
WHERE later.income_year = earlier.income_year + 1 AND earlier.top_kind <> 'foreign'
