SELECT income_year, cause, locus, count(*) AS companies
FROM control_change_causes
WHERE curr_kind = 'foreign'
GROUP BY income_year, cause, locus
